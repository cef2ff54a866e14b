"""Purchase propensity: learn from browsing behaviour which sessions end in a
purchase, and score every session, including the ones still open.

Features describe a session's behaviour before its first purchase (all of it when
there is none), so the label does not leak into them.  Sessions are split into
training and held-out sets by a hash of the session id, so the split is stable across
runs and scales.  The model is a logistic regression on standardised features fitted
with Spark ML; scoring is plain column arithmetic with its coefficients.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.events import CART, PURCHASE, REMOVE, VIEW, distinct_events
from sluice.session import ensure_checkpoint_dir

FEATURES = [
    "views", "carts", "removes", "events", "products", "duration_s", "mean_price",
    "max_cart_price", "start_hour", "known_user",
]
# One session in this many is held out from training.
HOLDOUT_MODULUS = 5
# A session without a purchase can still get one for this long after its last event.
OPEN_SECONDS = 24 * 3600


def session_features(events: DataFrame) -> DataFrame:
    """One row per non-NULL user_session: behaviour before the first purchase, the
    label (1.0 when the session has a purchase) and ``last_event``, when it was last active.
    A session that opens with its purchase has no behaviour: all features are 0."""
    sessions = events.where(F.col("user_session").isNotNull())
    t = F.col("event_type")
    whole = sessions.groupBy("user_session").agg(
        F.min(F.when(t == PURCHASE, F.col("event_time"))).alias("first_purchase"),
        F.max("event_time").alias("last_event"),
    )
    before = sessions.join(whole, "user_session").where(
        F.col("first_purchase").isNull() | (F.col("event_time") < F.col("first_purchase"))
        | ((F.col("event_time") == F.col("first_purchase")) & (t != PURCHASE))
    )
    feats = before.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.when(t == VIEW, 1)).cast("double").alias("views"),
        F.count(F.when(t == CART, 1)).cast("double").alias("carts"),
        F.count(F.when(t == REMOVE, 1)).cast("double").alias("removes"),
        F.count(F.lit(1)).cast("double").alias("events"),
        F.approx_count_distinct("product_id").cast("double").alias("products"),
        ((F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))) / 1e6).alias("duration_s"),
        F.coalesce(F.avg(F.when(F.col("price") >= 0, F.col("price"))), F.lit(0.0)).alias("mean_price"),
        F.coalesce(F.max(F.when((t == CART) & (F.col("price") >= 0), F.col("price"))), F.lit(0.0))
        .alias("max_cart_price"),
        F.hour(F.min("event_time")).cast("double").alias("start_hour"),
        F.max(F.col("user_id").isNotNull().cast("double")).alias("known_user"),
    )
    split = F.when(F.pmod(F.xxhash64("user_session"), F.lit(HOLDOUT_MODULUS)) == 0, "test") \
        .otherwise("train")
    label = F.col("first_purchase").isNotNull().cast("double")
    return whole.select("user_session", "last_event", label.alias("label")) \
        .join(feats, "user_session", "left").na.fill(0.0, FEATURES).withColumn("split", split)


def fit(features: DataFrame) -> Column:
    """The purchase probability, as arithmetic on the feature columns, of a model fitted
    to the training sessions that have any behaviour before a purchase."""
    train = features.where((F.col("split") == "train") & (F.col("events") > 0))
    model = LogisticRegression(labelCol="label", maxIter=50, regParam=0.01).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    )
    margin = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray(), strict=True):
        margin = margin + F.col(name) * float(weight)
    return 1 / (1 + F.exp(-margin))


def purchase_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every browsing session with its purchase probability, held-out flag and label.
    ``open`` marks the ones worth acting on: no purchase, and active in the last day
    before the newest event."""
    ensure_checkpoint_dir(spark)
    features = session_features(distinct_events(spark, base_dir)).checkpoint()
    newest = F.lit(features.agg(F.unix_seconds(F.max("last_event"))).first()[0]).cast("long")
    return features.select(
        "user_session", "user_id", *FEATURES, "label", "split",
        fit(features).alias("purchase_probability"),
        ((F.col("label") == 0) & (newest - F.unix_seconds("last_event") <= OPEN_SECONDS)).alias("open"),
    )

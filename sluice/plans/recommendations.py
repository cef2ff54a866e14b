"""Which products each shopper is likely to buy next, learned from everyone's events.

The chance that a user's next purchase is a product is a mixture of three habits:

* returning to a product they looked at or put in the cart before;
* buying in the categories they are active in, there by popularity;
* buying what is popular with everyone.

How much each habit counts is learned from the purchases of the last week: the shares are
those under which the events before that week make its purchases most likely.  A habit that
foretells no more than popularity does gets no weight.

Only products that can reach a user's list are scored: their own, and the most popular of
their categories and of the whole shop, each as many as the list needs beyond what the user
has bought.  So the candidates grow with users and purchases, not with users times products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.sequence import sequence_number
from sluice.plans.events import CART, PURCHASE, VIEW, distinct_events
from sluice.session import ensure_checkpoint_dir, scratch_path

LIST_LENGTH = 10
HOLDOUT = "7 days"
#: What a view and a cart count for in a product's popularity, beside a purchase.
WEIGHTS = {VIEW: 0.1, CART: 0.3, PURCHASE: 1.0}
#: Steps in which the shares of the habits are improved, from equal ones.
STEPS = 20
#: Purchases out of sheer popularity that are assumed beside those seen, so that a few can't mislead.
PRIOR = 5.0
#: Users with more purchases than this look up their candidates by rank instead of in a ready list.
READY = 1000
#: Copies of each category's ready list, over which the category's users are spread.
SALTS = 64
#: Ranking blocks for products of equal popularity.
BLOCKS = 256


@dataclass(frozen=True)
class Model:
    """``products (product_id, category_id, share, in_category, rank, category_rank)``,
    ``interests (user_id, category_id, share)``, ``seen (user_id, product_id, share)``,
    ``bought (user_id, product_id)``, and how much each habit counts."""

    products: DataFrame
    interests: DataFrame
    seen: DataFrame
    bought: DataFrame
    returning: float
    by_category: float

    def save(self, path: str) -> None:
        """Write the model's tables under ``path`` as Parquet."""
        for name in ("products", "interests", "seen", "bought"):
            getattr(self, name).write.parquet(f"{path}/{name}")
        spark = self.products.sparkSession
        spark.createDataFrame([(self.returning, self.by_category)], "returning double, by_category double") \
            .write.parquet(f"{path}/habits")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Model:
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in ("products", "interests", "seen", "bought")}
        return Model(**tables, **spark.read.parquet(f"{path}/habits").first().asDict())


def _popular(events: DataFrame) -> DataFrame:
    """Products with their share of all demand and of their category's, and their places in both."""
    weight = F.coalesce(*[F.when(F.col("event_type") == t, w) for t, w in WEIGHTS.items()], F.lit(0.0))
    products = events.groupBy("product_id").agg(
        F.max_by("category_id", F.struct("event_time", "category_id")).alias("category_id"),
        (F.sum(weight) + 0.01).alias("demand"),
    ).withColumn("demand", F.round("demand", 2)).checkpoint()
    whole = products.agg(F.sum("demand").alias("whole"))
    block = F.pmod(F.xxhash64("product_id"), F.lit(BLOCKS))
    buckets = [-F.col("demand"), block]
    ranked = sequence_number(products, [*buckets, F.col("product_id")], buckets, "rank")
    # Numbered category by category, a product's place is its distance from the category's first.
    buckets = [F.col("category_id"), *buckets]
    ranked = sequence_number(ranked, [*buckets, F.col("product_id")], buckets, "place").checkpoint()
    categories = ranked.groupBy("category_id").agg(F.sum("demand").alias("in_all"), F.min("place").alias("first"))
    return ranked.join(categories, "category_id").crossJoin(F.broadcast(whole)).select(  # one row
        "product_id", "category_id", (F.col("demand") / F.col("whole")).alias("share"),
        (F.col("demand") / F.col("in_all")).alias("in_category"), "rank", (F.col("place") - F.col("first") + 1).alias("category_rank"),
    )


def _tables(events: DataFrame) -> dict[str, DataFrame]:
    """The tables of a ``Model``, by name."""
    known = events.where("user_id IS NOT NULL")
    products = _popular(events)
    looked = known.groupBy("user_id", "product_id").agg(
        F.count(F.when(F.col("event_type").isin(VIEW, CART), 1)).alias("looks"), F.count(F.lit(1)).alias("n"),
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("bought"),
    ).checkpoint()
    per_user = looked.groupBy("user_id").agg(F.sum("n").alias("events"))
    interests = (
        looked.join(products.select("product_id", "category_id"), "product_id")
        .groupBy("user_id", "category_id").agg(F.sum("n").alias("n")).join(per_user, "user_id")
        .select("user_id", "category_id", (F.col("n") / F.col("events")).alias("share"))
    )
    seen = looked.join(per_user, "user_id").select("user_id", "product_id", (F.col("looks") / F.col("events")).alias("share"))
    return {
        "products": products, "interests": interests, "seen": seen,
        "bought": looked.where("bought = 1").select("user_id", "product_id"),
    }


def _chances(pairs: DataFrame, interests: DataFrame, seen: DataFrame) -> DataFrame:
    """``pairs (user_id, product_id, category_id, share, in_category)`` with each habit's chance of that purchase."""
    return (
        pairs.join(seen.withColumnRenamed("share", "own"), ["user_id", "product_id"], "left")
        .join(interests.withColumnRenamed("share", "interest"), ["user_id", "category_id"], "left")
        .select(
            "user_id", "product_id", F.coalesce("own", F.lit(0.0)).alias("returning"),
            (F.coalesce("interest", F.lit(0.0)) * F.col("in_category")).alias("by_category"), F.col("share").alias("popular"),
        )
    )


def _new_purchases(events: DataFrame, cut: Column, known: DataFrame, bought: DataFrame) -> DataFrame:
    """What ``known`` users bought for the first time from ``cut`` on, as ``(user_id, product_id)``."""
    return (
        events.where((F.col("event_time") >= cut) & (F.col("event_type") == PURCHASE))
        .join(known.select("user_id").distinct(), "user_id").select("user_id", "product_id").distinct()
        .join(bought, ["user_id", "product_id"], "left_anti")
    )


def _last_week(events: DataFrame) -> Column:
    """When the last seven days of ``events`` begin."""
    return F.lit(events.agg(F.max("event_time").alias("t")).first().t) - F.expr(f"INTERVAL {HOLDOUT}")


def _habits(events: DataFrame) -> tuple[float, float]:
    """The shares of purchases that come from returning to a product and from interest in its category."""
    cut = _last_week(events)
    before = _tables(events.where(F.col("event_time") < cut))
    pairs = _new_purchases(events, cut, before["interests"], before["bought"]).join(before["products"], "product_id")
    chances = _chances(pairs, before["interests"], before["seen"]).checkpoint()
    habits = ["returning", "by_category", "popular"]
    shares = dict.fromkeys(habits, 1 / 3)
    for _ in range(STEPS):
        whole = sum(F.col(habit) * share for habit, share in shares.items())
        due = chances.agg(*(F.sum(F.col(habit) * shares[habit] / whole).alias(habit) for habit in habits)).first().asDict()
        counts = {habit: (due[habit] or 0.0) + (PRIOR if habit == "popular" else 0.0) for habit in habits}
        shares = {habit: n / sum(counts.values()) for habit, n in counts.items()}
    return shares["returning"], shares["by_category"]


def fit(events: DataFrame) -> Model:
    """Learn from ``events``, one row per message.  Events without a user count for popularity only."""
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    returning, by_category = _habits(events)
    path = scratch_path(spark, "recommendations")
    Model(**_tables(events), returning=returning, by_category=by_category).save(path)
    return Model.load(spark, path)


def _most_popular(wanted: DataFrame, products: DataFrame, keys: list[str], rank: str, length: int) -> DataFrame:
    """For each row of ``wanted (user_id, *keys, n)`` the first ``n + length`` products of its keys by ``rank``."""
    n = F.coalesce("n", F.lit(0))
    columns = ["product_id", "category_id", "share", "in_category"]
    best = F.array_sort(F.collect_list(F.struct(rank, *columns)))
    lists = products.where(F.col(rank) <= READY + length).groupBy(*keys).agg(best.alias("best")) \
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1 if keys else 0))))
    salt = F.pmod(F.xxhash64("user_id"), F.lit(SALTS)).cast("int") if keys else F.lit(0)
    few = wanted.where(n <= READY).withColumn("salt", salt).join(lists if keys else F.broadcast(lists), [*keys, "salt"]) \
        .select("user_id", F.explode(F.slice("best", F.lit(1), (n + length).cast("int"))).alias("p"))
    many = wanted.where(n > READY).select("user_id", *keys, F.explode(F.sequence(F.lit(1), (n + length).cast("int"))).alias(rank)) \
        .join(products.select(rank, *columns), [*keys, rank])
    return few.select("user_id", *(f"p.{name}" for name in columns)).union(many.select("user_id", *columns))


def recommend(model: Model, length: int = LIST_LENGTH) -> DataFrame:
    """``(user_id, rank, product_id, score)``: per user the ``length`` most likely products that
    they have not bought, or all such products if there are fewer."""
    products, bought = model.products, model.bought
    in_category = bought.join(products.select("product_id", "category_id"), "product_id") \
        .groupBy("user_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    in_all = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    users = model.interests.select("user_id").distinct().join(in_all, "user_id", "left")
    interests = model.interests.select("user_id", "category_id").join(in_category, ["user_id", "category_id"], "left")
    own = model.seen.select("user_id", "product_id").join(products, "product_id")
    candidates = (
        _most_popular(users, products, [], "rank", length)
        .union(_most_popular(interests, products, ["category_id"], "category_rank", length))
        .union(own.select("user_id", "product_id", "category_id", "share", "in_category"))
        .dropDuplicates(["user_id", "product_id"]).join(bought, ["user_id", "product_id"], "left_anti")
    )
    popular = max(0.0, 1 - model.returning - model.by_category) + 1e-6
    score = model.returning * F.col("returning") + model.by_category * F.col("by_category") + popular * F.col("popular")
    scored = _chances(candidates, model.interests, model.seen).select("user_id", "product_id", score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= length).select("user_id", "rank", "product_id", "score")


def hit_rates(events: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """How well lists made a week ago foretold the week's purchases.

    One row ``(purchases, model, popular)``: the products newly bought in the last seven
    days by users known before, and the shares of them on the users' lists and among the
    ``length`` most popular products.
    """
    cut = _last_week(events)
    model = fit(events.where(F.col("event_time") < cut))
    week = _new_purchases(events, cut, model.interests, model.bought)
    lists = recommend(model, length).select("user_id", "product_id", F.lit(1).alias("listed"))
    best = model.products.where(F.col("rank") <= length).select("product_id", F.lit(1).alias("best"))
    return week.join(lists, ["user_id", "product_id"], "left").join(F.broadcast(best), "product_id", "left").agg(
        F.count(F.lit(1)).alias("purchases"), F.avg(F.coalesce("listed", F.lit(0))).alias("model"),
        F.avg(F.coalesce("best", F.lit(0))).alias("popular"),
    )


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products for every user with events, learned from all shop events."""
    return recommend(fit(distinct_events(spark, base_dir)))

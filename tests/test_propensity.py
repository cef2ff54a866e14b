"""Held-out accuracy of the purchase propensity model.  The shop data carries a weak
signal (purchase rates between about 2% and 16% by behaviour), so the check is that
held-out sessions are ranked clearly better than chance at a scale where the estimate
is stable (about 3,000 held-out sessions)."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from sluice.plans.propensity import purchase_propensity


def test_held_out_sessions_rank_buyers_first(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    scored = purchase_propensity(spark, base).cache()
    sessions = spark.read.parquet(f"{base}/shop_events.parquet") \
        .where(F.col("user_session").isNotNull()).select("user_session").distinct().count()
    assert scored.count() == sessions
    still_open = scored.where("open").count()
    assert 0 < still_open < scored.where("label = 0").count()
    assert scored.where("open AND label = 1").count() == 0
    test = scored.where(F.col("split") == "test")
    assert test.where("label = 1").count() > 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="purchase_probability", labelCol="label") \
        .evaluate(test)
    assert auc > 0.55, auc

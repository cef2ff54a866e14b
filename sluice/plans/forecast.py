"""Forecast the units of each item that will be ordered on each of the next seven days.

A linear regression learns how an item's next week follows from its last week, its last four
weeks and its whole history; the week is then spread over the days as all orders are.  The
history is reduced to one row for each item and week first, so items in great demand cost no
more than others.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.plans.dimensions import dedupe_order_lines
from sluice.session import ensure_checkpoint_dir

DAYS = 7
FEATURES = ["last_week", "last_month", "ever"]
#: Weeks without any difference between weekdays that are added to the history.
EVEN_WEEKS = 4


@dataclass(frozen=True)
class DemandModel:
    """A week's units are ``intercept`` + ``weights`` · FEATURES; ``shares`` spreads them over the
    days after ``last``.  It was fitted to the days ``first`` to ``last``."""

    first: str
    last: str
    intercept: float
    weights: list[float]
    shares: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DemandModel:
        return cls(**json.loads(spark.read.text(path).first()[0]))


def daily_units(orders: DataFrame) -> DataFrame:
    """Units ordered of each item on each UTC date that has any."""
    return orders.where(F.col("item_id").isNotNull()).groupBy("item_id", F.to_date("created_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("units"))


def weekly_features(daily: DataFrame, first: date, last: date) -> DataFrame:
    """For each item and week of the history ``first`` to ``last``: the units, and FEATURES of the weeks before.

    Week 0 ends on ``last``; week -1 is the one to forecast, with no units yet.  The oldest
    week may have fewer than seven days, so features are units per day, times seven."""
    length = (last - first).days + 1
    oldest = (length - 1) // DAYS
    ago = F.floor(F.datediff(F.lit(last), "day") / DAYS).alias("ago")
    sold = daily.groupBy("item_id", ago).agg(F.sum("units").cast("double").alias("units"))
    weeks = sold.select("item_id").distinct().withColumn("ago", F.explode(F.sequence(F.lit(-1).cast("long"), F.lit(oldest).cast("long"))))
    filled = weeks.join(sold, ["item_id", "ago"], "left").na.fill(0.0, ["units"]) \
        .withColumn("days", F.when(F.col("ago") == oldest, length - DAYS * oldest).otherwise(DAYS))
    spans = {"last_week": 1, "last_month": 4, "ever": oldest + 1}

    def rate(weeks_back: int):
        before = Window.partitionBy("item_id").orderBy(F.desc("ago")).rowsBetween(-weeks_back, -1)
        return F.sum("units").over(before) * DAYS / F.sum("days").over(before)

    return filled.select("item_id", "ago", "units", *(rate(spans[name]).alias(name) for name in FEATURES)) \
        .where(F.col("ever").isNotNull())


def weekday_shares(daily: DataFrame, first: date, last: date) -> list[float]:
    """The part of a week's units that falls on each of the seven days after ``last``.

    Each weekday's mean is drawn towards the mean of all days by as much as EVEN_WEEKS weeks of it."""
    ahead = F.pmod(F.datediff("day", F.lit(last)) - 1, F.lit(DAYS)).alias("ahead")
    sold = dict(daily.groupBy(ahead).agg(F.sum("units")).collect())  # seven rows
    length = (last - first).days + 1
    even = sum(sold.values()) / length
    # The weekday of the day after ``last`` is the one that the history had DAYS - 1 days before its end.
    times = [(length + day) // DAYS for day in range(DAYS)]
    rates = [(sold.get(day, 0) + EVEN_WEEKS * even) / (times[day] + EVEN_WEEKS) for day in range(DAYS)]
    return [rate / sum(rates) for rate in rates]


def fit(daily: DataFrame, last: date | None = None) -> DemandModel | None:
    """The model of all ``daily`` units up to ``last``, by default the last day with any; None if there are none.

    With a single week of history each item is expected to sell as in that week."""
    first, newest = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return None
    last = last or newest
    shares = weekday_shares(daily, first, last)
    known = weekly_features(daily, first, last).where("ago >= 0")
    line = None
    if not known.isEmpty():
        examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
        line = LinearRegression(labelCol="units", regParam=0.01, solver="normal").fit(examples)
    weights = [float(w) for w in line.coefficients] if line else [0.0, 0.0, 1.0]
    return DemandModel(first.isoformat(), last.isoformat(), float(line.intercept) if line else 0.0, weights, shares)


def forecast(model: DemandModel, daily: DataFrame) -> DataFrame:
    """Expected units of each item of ``daily`` on each of the seven days after its last."""
    last = date.fromisoformat(model.last)
    week = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.weights, strict=True):
        week = week + F.col(name) * weight
    days = F.array(*(
        F.struct(F.lit(last + timedelta(days=ahead + 1)).alias("day"), F.lit(share).alias("share"))
        for ahead, share in enumerate(model.shares)
    ))
    coming = weekly_features(daily, date.fromisoformat(model.first), last).where("ago = -1").select("item_id", F.greatest(week, F.lit(0.0)).alias("week"), F.explode(days).alias("d"))
    return coming.select("item_id", "d.day", (F.col("week") * F.col("d.share")).alias("units"))


def held_out_errors(daily: DataFrame) -> DataFrame:
    """Summed squared errors over the last seven days: of a model fitted to the days before
    (``model``), and of repeating each item's units of the week before (``week_before``)."""
    last = daily.agg(F.max("day")).first()[0]
    schema = "units long, model double, week_before double"
    cut = last and last - timedelta(days=DAYS)
    past = daily.where(F.col("day") <= F.lit(cut))
    model = last and fit(past, cut)
    if not model:
        return daily.sparkSession.createDataFrame([], schema)
    expected = forecast(model, past)
    actual = daily.select("item_id", "day", F.col("units").alias("actual"))
    repeated = daily.select("item_id", F.date_add("day", DAYS).alias("day"), F.col("units").alias("repeated"))
    both = expected.join(actual, ["item_id", "day"], "left").join(repeated, ["item_id", "day"], "left").na.fill(0, ["actual", "repeated"])
    return both.agg(
        F.sum("actual").alias("units"), F.sum(F.pow(F.col("units") - F.col("actual"), 2)).alias("model"),
        F.sum(F.pow(F.col("repeated") - F.col("actual"), 2)).alias("week_before"),
    )


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """``daily_units`` of the orders, each counted once however often it was sent."""
    ensure_checkpoint_dir(spark)
    return daily_units(dedupe_order_lines(spark, base_dir)).checkpoint()


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units expected of each item on each of the seven days after the last order."""
    daily = order_history(spark, base_dir)
    model = fit(daily)
    return forecast(model, daily) if model else spark.createDataFrame([], "item_id long, day date, units double")

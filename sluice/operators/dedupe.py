"""Removing copies.  Both are aggregates, so a group with many copies is collapsed on
the map side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir


def drop_redeliveries(df: DataFrame, id_cols: Sequence[str] = ("msg_id",)) -> DataFrame:
    """One row per message id; rows sharing an id are exact copies."""
    return df.dropDuplicates(list(id_cols))


def first_per_content(
    df: DataFrame, content: Sequence[str], order: Sequence[str] = ("publish_time", "msg_id")
) -> DataFrame:
    """One row per distinct ``content`` (NULL equals NULL): the first in ``order``."""
    rest = [c for c in df.columns if c not in content]  # the key has the others
    first = df.groupBy(*content).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("__first"))
    return first.select(*[F.col(f"__first.{c}").alias(c) if c in rest else F.col(c) for c in df.columns])


def drop_redeliveries_once(df: DataFrame, id_cols: Sequence[str] = ("msg_id",)) -> DataFrame:
    """``drop_redeliveries`` written once to the shared checkpoint folder, for inputs
    that several branches of one plan read (each branch would otherwise repeat the
    shuffle)."""
    ensure_checkpoint_dir(df.sparkSession)
    return drop_redeliveries(df, id_cols).checkpoint(eager=True)

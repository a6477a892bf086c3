"""Per-group selection: one row per group chosen by an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order`` (e.g. newest first).

    Written as ``row_number() == 1`` so Spark applies the limit inside each
    partition before the shuffle (a window group limit): a large group sends
    one row per partition, not all of its rows. NULL group values form
    groups of their own. Ties beyond ``order`` are broken arbitrarily.
    """
    ranked = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("_rank", ranked).where(F.col("_rank") == 1).drop("_rank")

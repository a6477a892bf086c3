"""Equi-lookup of a small dimension table.

No broadcast is forced. Spark broadcasts the table when its estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution
re-checks with the measured size at run time; a table beyond the limit is
joined by shuffle instead, so a rules file that grows never exhausts memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``rows`` joined to ``table`` on ``key`` (exact equality; NULL keys
    never match). Repeated table rows multiply matching rows, and rows
    without a match survive with NULLs in a left join."""
    return rows.join(table, key, how)

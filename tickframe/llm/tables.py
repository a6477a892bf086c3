"""Small helpers shared by the operators of this subpackage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickframe.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work area and read it back:
    later steps neither recompute it nor depend on the executors that did."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few numbers that a broadcast may hold: some MB in the driver.
BROADCAST_ROWS = 50_000


def join_hint(df: DataFrame) -> str:
    """How to join ``df``, a table of a few numbers per row: by broadcast if it is
    short, else by shuffle. Spark goes by the size of files, and ids and flags take
    many times that in the driver's memory once they are unpacked."""
    return "broadcast" if df.count() <= BROADCAST_ROWS else "merge"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

"""Readers and writers: Parquet market files, rules CSV, ';'-delimited output."""

from tickframe.sources.parquet import (
    load_table,
    read_parquet_ntz,
    read_prices,
    read_snapshots_range,
    read_spots,
)

__all__ = [
    "load_table",
    "read_parquet_ntz",
    "read_prices",
    "read_snapshots_range",
    "read_spots",
]

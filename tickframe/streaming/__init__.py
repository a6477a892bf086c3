"""Structured Streaming jobs: continuous conversion, live conversion counts,
hourly spot bars, rolling volatility, gap alerts and price validation.

Every job reads arrival folders as streams, checkpoints its progress under a
caller-given folder, and writes through ``foreachBatch`` into batch-numbered
folders that are replaced, never appended, so a batch replayed after a
restart leaves the same output (exactly once).
"""

"""Ready-to-run jobs: each takes a session and the folder holding the market
tables (``fx_prices``, ``fx_spots``, ``ccy_rules``, ``quote_snapshots``,
``report_requests`` as ``<name>.parquet``) and returns a DataFrame."""

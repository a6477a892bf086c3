"""tickframe: market time-series analytics on Spark.

Two families of jobs are built from small DataFrame operators:

* FX price adjustment: match each price to the latest spot rate of its currency
  pair inside a tolerance window (an as-of join), look up the pair's conversion
  rule and convert the price, flagging rows that lack a factor or a spot.
* Gated rolling volatility: per security, the sample standard deviation of
  bid, mid and ask over the last ``n`` snapshots, reported only when those
  snapshots span exactly ``n - 1`` steps.

Everything is expressed with the DataFrame API so Catalyst plans it; the
operators take column names and durations as parameters.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]

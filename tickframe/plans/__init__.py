"""Complete jobs over DataFrames: price conversion, rolling volatility and
the reports built on them."""

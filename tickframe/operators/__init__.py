"""DataFrame-to-DataFrame operators (joins, series windows, grouping)."""

"""Column-level helpers: time arithmetic, price conversion rules and checks."""

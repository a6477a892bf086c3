"""The conversion decision table as Column expressions.

=================  ======  =====  ===========================  =======  ============  ========================
convert_price      factor  spot   new_price                    applied  insufficient  error_message
=================  ======  =====  ===========================  =======  ============  ========================
false/NULL/no rule any     any    price, unrounded             false    false         ''
true               set     set    price / factor + spot, 2 dp  true     false         ''
true               NULL    any    NULL                         false    true          'No conversion factor'
true               set     NULL   NULL                         false    true          'No spot rate in window'
=================  ======  =====  ===========================  =======  ============  ========================

A zero factor still counts as applied, with a NULL value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Messages written to error_message; they must stay exactly as they are.
NO_FACTOR = "No conversion factor"
NO_SPOT = "No spot rate in window"


def wants_conversion(flag: Column) -> Column:
    """``flag IS TRUE``: NULL flags and unknown pairs pass through."""
    return flag.eqNullSafe(F.lit(True))


def decision_columns(price="price", flag="convert_price", factor="conversion_factor", spot="spot_mid_rate", decimals=2):
    """``new_price, conversion_applied, insufficient_data, error_message``.

    Each condition is built once and shared by the four columns.
    """
    p, fl, fa, sp = (F.col(c) if isinstance(c, str) else c for c in (price, flag, factor, spot))
    wants = wants_conversion(fl)
    message = F.when(wants & fa.isNull(), NO_FACTOR).when(wants & sp.isNull(), NO_SPOT).otherwise("")
    # Scaling first and rounding to a whole number matches the usual rounding of
    # doubles (1.005 -> 1.0); adding zero turns -0.0 into 0.0.
    scale = F.lit(float(10**decimals))
    converted = F.round((F.try_divide(p, fa.cast("double")) + sp) * scale) / scale + F.lit(0.0)
    return [
        F.when(~wants, p).when(message == "", converted).alias("new_price"),
        (wants & (message == "")).alias("conversion_applied"),
        (message != "").alias("insufficient_data"),
        message.alias("error_message"),
    ]

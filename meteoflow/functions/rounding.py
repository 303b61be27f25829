"""Report rounding: decimal, half away from zero.

Rounding a double directly is not portable (16.025 is stored just below
16.025).  Rounding first to 10 decimals absorbs that representation and
summation noise, then a decimal round to the report scale rounds half away
from zero: 1.005 -> 1.01, 16.025 -> 16.03, -20.125 -> -20.13.  NaN and
infinities have no decimal form and give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOISE_SCALE = 10


def round_half_away(x: Column | str, scale: int = 2) -> Column:
    """Round a double for reports; NaN gives null, null stays null."""
    x = F.col(x) if isinstance(x, str) else x
    finite = F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
    as_decimal = finite.try_cast(f"decimal(38,{NOISE_SCALE})")
    return F.round(F.round(as_decimal, NOISE_SCALE), scale).cast("double")

"""Reading measurement text as numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction or a fraction alone, and an
# optional exponent, with white space allowed at both ends.  Anything else ('', 'null', 'NaN',
# 'inf', '1d', '12,5', ...) is not a number.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def decimal_number(col: Column) -> Column:
    """Text read as a finite double, or null.

    Spark's own cast also accepts '1d', 'NaN' and 'inf'; the pattern guard rejects them, and the
    finiteness test drops values such as '1e400' that overflow to infinity.
    """
    text = col.cast("string")
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))

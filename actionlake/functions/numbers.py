"""Strict number parsing for hand-written logs and text-typed exports.

Spark's own string-to-number cast trims white space and accepts a fraction, while
the JVM programs that produce and consume these logs (``"12".toLong``) accept
only an optional minus sign followed by ASCII digits.  These helpers reproduce the
strict rule with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and ASCII digits, anchored at the true end of input.
SIGNED_DIGITS = "^-?[0-9]+\\z"


def is_strict_long(col: Column) -> Column:
    """True when ``col`` is an optional minus and ASCII digits within bigint range."""
    return F.coalesce(col.rlike(SIGNED_DIGITS) & col.try_cast("bigint").isNotNull(), F.lit(False))


def count_or_zero(col: Column) -> Column:
    """A text count as bigint where an empty string or null counts 0.

    Any other text that is not an optional minus and digits is an error rather
    than a silent zero, so a corrupt export cannot shrink a total unnoticed.
    """
    missing = F.coalesce(col, F.lit("")) == ""
    return (
        F.when(missing, F.lit(0).cast("bigint"))
        .when(col.rlike(SIGNED_DIGITS), col.cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit("not a count: "), col)).cast("bigint"))
    )

"""Fixed power-of-two bins for heavy-tailed counts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from flowscope.functions.columns import quoted

MAX_EXPONENT = 40


def magnitude(name: str) -> Column:
    """Return the bin index as a tinyint: the smallest k >= 0 with ``value < 2^k``.

    All values of 2^40 or more fall in bin 41. The column must be finite and non-null.
    """
    quoted_name = quoted(name)
    n_bits = f"length(bin(bigint(least({quoted_name}, {2**MAX_EXPONENT}L))))"
    return expr(f"tinyint(if({quoted_name} < 1, 0, {n_bits}))")

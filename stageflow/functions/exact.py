"""Round and compare means without floating-point arithmetic.

A double cannot represent 1.005, and Spark's decimal average is limited to six places, so either would round
halves incorrectly and create false ties. Jobs keep exact totals and counts and apply these expressions last.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio(total: str, count: str, precision: int, scale: int) -> Column:
    """Return ``total / count`` as ``decimal(precision, scale)``, rounded half away from zero; null if the count is 0.

    ``total`` and ``count`` are SQL expressions of an integral or decimal type. The count must be non-negative.
    """
    unscaled_abs = (
        f"(abs({total}) * {2 * 10**scale}BD + ({count})) div nullif(({count}) * 2BD, 0)"
    )
    unscaled = f"if(({total}) < 0, -1, 1) * ({unscaled_abs})"
    return expr(
        f"CAST({unscaled} * {Decimal(1).scaleb(-scale):f}BD AS decimal({precision}, {scale}))"
    )


def mean(total: str, count: str) -> Column:
    """Return ``total / count`` as a double, or null if the count is 0."""
    return expr(f"CAST({total} AS double) / nullif({count}, 0)")


def mean_desc_sort_key(total: str, count: str) -> Column:
    """Build an ascending sort key that puts the highest exact mean first and null totals last.

    The fraction keeps 24 decimal places, enough to distinguish any two means of scale-2 values for counts up to 10^11.
    """
    negated = f"-coalesce({total}, 0)"
    divisor = f"greatest({count}, 1)"
    return expr(f"""named_struct(
            'missing', {total} IS NULL,
            'whole', {negated} div {divisor},
            'fraction', CAST({negated} % {divisor} AS decimal(38, 24)) / {divisor})""")

"""Exact sums and means of monetary amounts and distances.

Amounts arrive as doubles, and floating-point sums are order-dependent, so a result on a rounding boundary could
change between runs. Totals here are decimals with a scale of 6: deterministic for any partitioning, and safe to
re-aggregate in a later aggregation, merge or streaming batch.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.columns import as_column

TOTAL_TYPE = "decimal(38,6)"

# Narrow enough that dividing by a row count keeps 18 decimal places, so a mean is effectively rounded only once.
DIVIDEND_TYPE = "decimal(26,6)"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def exact_sum(value: Column | str, frequency: Column | None = None) -> Column:
    """Aggregate finite values into a decimal sum, optionally weighted by ``frequency``; null if there are none.

    Whole units and millionths are summed separately as primitives, which is several times faster than casting each
    row to a decimal and cannot overflow below ten trillion rows per group. Totals are exact up to 2**53, have
    double precision beyond that, and must stay below 10**31.
    """
    amount = finite_or_null(value)
    units = F.rint(amount)
    millionths = F.rint((amount - units) * 1e6).cast("long")
    if frequency is not None:
        units = units * frequency
        millionths = millionths * frequency
    fractional_sum = F.sum(millionths).cast("decimal(19,0)") * F.lit(
        Decimal("0.000001")
    )
    return (F.sum(units).cast("decimal(31,0)") + fractional_sum).cast(TOTAL_TYPE)


def round_money(total: Column | str) -> Column:
    """Round a decimal total to two places, half away from zero, and cast it to double."""
    return F.round(total, 2).cast("double")


def round_money_or_zero(total: Column | str) -> Column:
    """Apply :func:`round_money`, returning 0 for a null total such as the sum of no rows."""
    return F.coalesce(round_money(total), F.lit(0.0))


def rounded_mean(total: Column | str, count: Column | str, digits: int = 2) -> Column:
    """Divide an exact total by a count, rounding half away from zero; null when the count is 0."""
    exact_mean = F.round(
        F.try_divide(as_column(total).try_cast(DIVIDEND_TYPE), count), digits
    ).cast("double")
    return F.coalesce(exact_mean, safe_divide(total, count))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def _round_half_away_from_zero(value: Column) -> Column:
    nearest = F.rint(value)
    return F.when(F.abs(value - nearest) == 0.5, value + F.signum(value) / 2).otherwise(
        nearest
    )


def round_measure(value: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places by scaling it, rounding half away from zero, and scaling back."""
    scale = 10.0**digits
    return _round_half_away_from_zero(as_column(value) * scale) / scale


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents as a double, correcting for floating-point error so that 1.005 gives 101."""
    return _round_half_away_from_zero(F.rint(as_column(amount) * 1e6) / 1e4)


def tip_rate(
    tip: Column | str = "tip_amount", total: Column | str = "total_amount"
) -> Column:
    """Return the tip as a fraction of the billed total (not the fare), or null when the total is 0."""
    return F.try_divide(tip, total)

"""Number parsing, exact means and number text, as Spark column expressions.

Everything here is a built-in expression, so it stays inside whole-stage
code generation and costs no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming a field: space, tab, line
# feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"

# A finite decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent.  Rejects "NaN", "Infinity", "1,5",
# "1.5.2", "-", "//" and anything with inner spaces.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Type every mean is taken in: inputs are rounded half up to four places, and
# the sum of such decimals is exact.
MEAN_INPUT_TYPE = "decimal(18,4)"

# Type every cleaning sum is taken in.  The raw readings carry one decimal
# place; six places keep any finer input and make sums independent of the
# order in which partitions are added.
SUM_INPUT_TYPE = "decimal(24,6)"

# Type of sums that are kept and added to later.
RUNNING_SUM_TYPE = "decimal(38,6)"


def trim_ws(c: Column) -> Column:
    """Strip white space (including tabs and carriage returns) at both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(c: Column) -> Column:
    """True when the text is empty or white space only, of any kind but no-break spaces."""
    return c.rlike(r"^\p{javaWhitespace}*$")


def parse_decimal(c: Column) -> Column:
    """The trimmed text as a double when it is written as a decimal, else null.

    The cast runs only on text the pattern accepts, so blank and malformed
    fields never reach the (slow) failing-cast path.  A decimal too large for
    a double gives infinity; ``finite_or_null`` turns that into null.
    """
    return decimal_of_trimmed(trim_ws(c))


def decimal_of_trimmed(t: Column) -> Column:
    """As ``parse_decimal``, for text that is already trimmed."""
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def finite_or_null(c: Column) -> Column:
    """The value when finite, else null.

    Apply it to a column computed in an earlier projection, so that the
    parse is evaluated once and not again for this test.
    """
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def parse_finite_decimal(c: Column) -> Column:
    """The trimmed text as a double when it is a finite decimal, else null."""
    return finite_or_null(parse_decimal(c))


def mean_input(c: Column) -> Column:
    """A measure rounded half up to four places, ready for an exact mean."""
    return c.cast(MEAN_INPUT_TYPE)


def _misfit(c: Column) -> Column:
    """Whether a number is too large for the exact sum, or has more than six places (beyond a double's noise)."""
    millionths = c * F.lit(1e6)
    return (F.abs(c) >= F.lit(1e17)) | (F.abs(millionths - F.rint(millionths)) > F.abs(c) * F.lit(1e-7))


def running_total(c: Column) -> Column:
    """Aggregate a measure to a struct: its ``exact`` decimal sum and its ``approx`` double sum.

    ``exact`` is null when a value is too large or too fine for the decimal
    type; ``total_value`` then takes the double sum, so every finite number
    can be summed.
    """
    exact = c.try_cast(SUM_INPUT_TYPE)
    return F.struct(
        F.when(F.count_if(_misfit(c)) == 0, F.sum(exact)).cast(RUNNING_SUM_TYPE).alias("exact"), F.sum(c).alias("approx")
    )


def combined_total(t: Column) -> Column:
    """Aggregate running totals to one."""
    every = F.count(t["exact"]) == F.count(F.lit(1))
    return F.struct(
        F.when(every, F.sum(t["exact"])).cast(RUNNING_SUM_TYPE).alias("exact"), F.sum(t["approx"]).alias("approx")
    )


def total_value(t: Column) -> Column:
    """The value of a running total as a double."""
    return F.coalesce(t["exact"].cast("double"), t["approx"])


def sum_over(c: Column, window) -> Column:
    """The sum of a measure over a window, exact where every value allows it, as a double."""
    exact = c.try_cast(SUM_INPUT_TYPE)
    fits = F.count_if(_misfit(c)).over(window) == 0
    return F.when(fits, F.sum(exact).over(window).cast("double")).otherwise(F.sum(c).over(window))


def mean_total(c: Column) -> Column:
    """Aggregate a measure for ``mean_of_total``: as ``running_total``, of values rounded to four places."""
    exact = c.try_cast(MEAN_INPUT_TYPE)
    return F.struct(F.when(F.count(exact) == F.count(c), F.sum(exact)).alias("exact"), F.sum(c).alias("approx"))


def mean_of_total(t: Column, n: Column, places: int) -> Column:
    """The mean of a ``mean_total``, rounded half away from zero to ``places`` decimals."""
    return F.coalesce(rounded_mean(t["exact"], n, places), F.round(t["approx"] / F.nullif(n, F.lit(0)), places))


def rounded_mean(total: Column, n: Column, places: int) -> Column:
    """Round ``total / n`` half away from zero to ``places`` decimals, exactly.

    ``total`` is a decimal sum and ``n`` a positive row count.  The quotient is
    taken with Spark's integral division on decimals, so no intermediate
    rounding can move a value across a tie, however many rows are averaged:

        round(|t| / n, p) = (2 * 10^p * |t| + n) div (2 * n) / 10^p

    Returns a double (the sign of ``total`` is kept), or null when ``n`` is 0.
    """
    scale = 10**places
    numerator = (F.abs(total) * F.lit(2 * scale) + n).cast("decimal(38,6)")
    steps = F.call_function("div", numerator, n * F.lit(2))
    value = steps.cast("double") / F.lit(float(scale))
    return F.when(n > 0, F.when(total < 0, -value).otherwise(value))


def exact_mean(total: Column, n: Column) -> Column:
    """Unrounded mean of a sum, as a double."""
    return F.when(n > 0, total.cast("double") / n)


def double_text(c: Column) -> Column:
    """Shortest decimal text that reads back to the double, Java style.

    At least one digit follows the point, and magnitudes below 10^-3 or from
    10^7 use E-notation (``1.0E-4``, ``1.0E7``), as Spark's cast gives.
    """
    return c.cast("string")


def fixed_text(c: Column, places: int) -> Column:
    """The value with exactly ``places`` decimals, rounded half up."""
    return F.format_string(f"%.{places}f", c)

"""Shortest text of a 32-bit float, in the layout of Java's ``Float.toString``.

Reports print each measure as the 32-bit float nearest the computed value,
using the fewest significant digits that read back as that same float, with
at least one fractional digit, and E notation below 1e-3 or from 1e7 in
magnitude: ``75.5``, ``95.0``, ``23.60176``, ``1.0E-4``, ``3.0653904E11``.
When two shortest decimals read back, the nearer one wins, and on an exact
tie the one ending in an even digit.

Spark's own float-to-string cast defers to the JVM, whose output is not
always the shortest on older Java releases, so the digits are chosen here:
for each precision from one to nine significant digits the value is printed
in scientific form and read back; the first precision that reads back as the
same float wins. All of it is plain column expressions, evaluated in two
projections so the candidate search runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_FLOAT_DIGITS = 9  # nine significant digits always identify a float
_SCI = r"^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"


def _candidate(f: Column, d: Column, digits: int) -> Column:
    """``digits`` significant digits of ``d`` in %e form, ties to even.

    Java's formatter rounds half up. A tie is possible only when ``d`` has
    exactly ``digits + 1`` significant digits ending in 5; then the even
    neighbour is kept by dropping that 5 when the digit before it is even.
    """
    rounded = F.format_string(f"%.{digits - 1}e", d)
    longer = F.format_string(f"%.{digits}e", d)
    mantissa = F.regexp_extract(longer, r"^-?([0-9.]+)e", 1)
    before_five = F.substring(F.regexp_replace(mantissa, r"\.", ""), digits, 1)
    is_tie = (
        (longer.try_cast("double") == d)
        & mantissa.endswith("5")
        & before_five.isin("0", "2", "4", "6", "8")
    )
    text = F.when(is_tie, F.regexp_replace(longer, r"\.?5e", "e")).otherwise(rounded)
    return F.when(text.try_cast("float") == f, text)


def shortest_scientific(value: Column) -> Column:
    """Shortest %e text that reads back as ``value`` rounded to a float."""
    f = value.cast("float")
    d = f.cast("double")
    return F.coalesce(*[_candidate(f, d, n) for n in range(1, _MAX_FLOAT_DIGITS + 1)])


def java_layout(f: Column, sci: Column) -> Column:
    """Lay out the shortest digits ``sci`` of float ``f`` as Java prints them."""
    d = f.cast("double")
    sign = F.regexp_extract(sci, _SCI, 1)
    lead = F.regexp_extract(sci, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(sci, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(sci, _SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)

    # Plain layout: digits placed around the decimal point.
    whole = F.rpad(digits, F.greatest(n, exp + 1), "0").substr(F.lit(1), exp + 1)
    after = F.when(n > exp + 1, digits.substr(exp + 2, n))
    plain_pos = F.concat(whole, F.lit("."), F.coalesce(after, F.lit("0")))
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, plain_pos).otherwise(plain_neg))

    # E layout: one digit, a point, at least one more digit, then E and the
    # exponent without a plus sign.
    e_form = F.concat(
        sign,
        lead,
        F.lit("."),
        F.when(frac == "", F.lit("0")).otherwise(frac),
        F.lit("E"),
        exp.cast("string"),
    )
    magnitude = F.abs(d)
    return (
        F.when(f.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(f), F.lit("NaN"))
        .when(d == float("inf"), F.lit("Infinity"))
        .when(d == float("-inf"), F.lit("-Infinity"))
        .when(d == 0, F.when(sci.startswith("-"), "-0.0").otherwise("0.0"))
        .when((magnitude >= 1e-3) & (magnitude < 1e7), plain)
        .otherwise(e_form)
    )


def with_float_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add column ``target``: the float text of numeric column ``source``."""
    f_col, sci_col = f"__{target}_f", f"__{target}_sci"
    staged = df.withColumn(f_col, F.col(source).cast("float"))
    staged = staged.withColumn(sci_col, shortest_scientific(F.col(f_col)))
    return staged.withColumn(target, java_layout(F.col(f_col), F.col(sci_col))).drop(
        f_col, sci_col
    )

"""Reading exchange number text.

The exchange sends prices and volumes as text, and stored snapshots hold
junk such as ``n/a``, blanks, HTML error pages or padded numbers. Every KPI
reads such text with :func:`read_decimal`: surrounding white space is
removed, a decimal number (sign, fraction and exponent allowed) becomes a
double, ``NaN`` and ``Infinity`` (any letter case, optional sign) become the
special values, and anything else becomes NULL. Nothing here raises, so the
jobs run with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"
# The characters a decimal number (sign, fraction, exponent) is made of.
DECIMAL_CHARS = "0123456789.+-eE"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE))


def read_decimal(c: Column | str) -> Column:
    """Text as a double: decimal numbers, NaN and Infinity; NULL otherwise.

    Text made only of digits, '.', signs and 'e' goes to the numeric cast,
    which accepts exactly the well-formed decimals among such strings;
    everything else is either a special value or NULL. Casting is
    ``try_cast``, so nothing raises under ANSI mode.
    """
    t = strip_ws(c)
    low = F.lower(t)
    return (
        F.when(F.translate(t, DECIMAL_CHARS, "") == "", t.try_cast("double"))
        .when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("infinity", "+infinity"), F.lit(float("inf")))
        .when(low == "-infinity", F.lit(float("-inf")))
    )


def is_finite(c: Column) -> Column:
    """True for numbers other than NaN and +-Infinity; NULL for NULL."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def duckdb_read_decimal(expr: str) -> str:
    """The same reading rule as DuckDB SQL, for reference queries."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '[+]?infinity') THEN 'Infinity'::DOUBLE "
        f"WHEN lower({t}) = '-infinity' THEN '-Infinity'::DOUBLE END)"
    )

"""Column expressions that turn delivered CSV text into typed values.

Listing extracts arrive as text. A field is *missing* when it is NULL or
exactly one of the usual CSV missing-value tokens; everything else is parsed
by one of three rules:

* lenient number: a decimal number (sign, fraction and exponent allowed),
  anything else becomes NULL. Never NaN.
* strict integer: a decimal number truncated toward zero, kept exact up to
  64 bits (no detour through double, which corrupts ids above 2^53).
* text: unchanged, missing becomes NULL. Case and white space are kept.

A decimal number has the form of ``DECIMAL_PATTERN``: sign, digits, fraction
and exponent. It is recognised by its characters and a cast, which is several
times cheaper per row than a regular expression. ``$95``, ``1,250``, ``95d``,
``NaN``, ``Infinity`` and padded text are not numbers.

All helpers return JVM-side expressions, so they stay inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing: NULL or exactly one of these 19 texts
# (the default missing-value markers of common CSV readers).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The accepted number form: optional sign, digits with an optional fraction,
# optional exponent. No thousands separators, units or currency.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Exact decimal type used on the way from text to 64-bit integers.
_EXACT = "decimal(38,18)"


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


_TOKENS_SQL = ", ".join("'" + t.replace("'", "\\'") + "'" for t in MISSING_TOKENS)


# SQL text of each rule. Helpers below wrap them in one ``F.expr`` call each:
# building an expression costs one call into the JVM instead of one per
# literal and operator, which keeps plan construction fast.


def missing_sql(c: str) -> str:
    return f"({_name(c)} IS NULL OR {_name(c)} IN ({_TOKENS_SQL}))"


def _plain_sql(c: str) -> str:
    # Digits, signs, point and exponent only: no padding, suffixes or hexadecimal forms.
    return f"translate({_name(c)}, '0123456789+-.eE', '') = ''"


def decimal_sql(c: str) -> str:
    return f"({_plain_sql(c)} AND coalesce(abs(try_cast({_name(c)} AS DOUBLE)) < double('Infinity'), false))"


def exact_long_sql(c: str) -> str:
    # The decimal cast alone would ignore padding, and round a fraction of over 18 digits instead of cutting it.
    text = f"CASE WHEN length({_name(c)}) > 19 THEN regexp_replace({_name(c)}, '([.][0-9]{{17}})[0-9]+', '$1') ELSE {_name(c)} END"
    return f"(CASE WHEN {_plain_sql(c)} THEN try_cast(try_cast({text} AS {_EXACT}) AS BIGINT) END)"


def double_sql(c: str) -> str:
    return f"(CASE WHEN {decimal_sql(c)} THEN try_cast({_name(c)} AS DOUBLE) END)"


def long_fails_sql(c: str, required: bool = True) -> str:
    # Every missing token fails the exact cast too, so a required value
    # fails exactly when the cast gives NULL.
    if required:
        return f"({exact_long_sql(c)} IS NULL)"
    return f"(NOT {missing_sql(c)} AND {exact_long_sql(c)} IS NULL)"


def int_fails_sql(c: str, required: bool = True) -> str:
    if required:
        return f"(try_cast({exact_long_sql(c)} AS INT) IS NULL)"
    return f"(NOT {missing_sql(c)} AND try_cast({exact_long_sql(c)} AS INT) IS NULL)"


def double_fails_sql(c: str, required: bool = False) -> str:
    bad = f"(NOT {missing_sql(c)} AND NOT {decimal_sql(c)})"
    return f"({bad} OR {missing_sql(c)})" if required else bad


def is_missing(c: str) -> Column:
    """True when the field is NULL or a missing-value token."""
    return F.expr(missing_sql(c))


def is_decimal_text(c: str) -> Column:
    """True when the field is a plain decimal number."""
    return F.expr(decimal_sql(c))


def text_value(c: str) -> Column:
    """The text unchanged, or NULL when it is missing."""
    return F.expr(f"CASE WHEN NOT {missing_sql(c)} THEN {_name(c)} END")


def lenient_double(c: str) -> Column:
    """A decimal number as double; missing or anything else becomes NULL."""
    return F.expr(double_sql(c))


def exact_long(c: str) -> Column:
    """A decimal number truncated toward zero as a 64-bit integer.

    NULL when the text is missing, not a decimal number, or out of range.
    The value goes through an exact decimal, so 18-digit ids stay exact.
    """
    return F.expr(exact_long_sql(c))


def exact_int(c: str) -> Column:
    """As :func:`exact_long`, then narrowed to 32 bits (NULL if it does not fit)."""
    return F.expr(f"try_cast({exact_long_sql(c)} AS INT)")


def strict_double(c: str) -> Column:
    """A decimal number as double; missing becomes NULL (junk is a failure)."""
    return F.expr(double_sql(c))


def long_fails(c: str, required: bool = True) -> Column:
    """True when a strict 64-bit integer cast of the field fails."""
    return F.expr(long_fails_sql(c, required))


def int_fails(c: str, required: bool = True) -> Column:
    """True when a strict 32-bit integer cast of the field fails."""
    return F.expr(int_fails_sql(c, required))


def double_fails(c: str, required: bool = False) -> Column:
    """True when a strict double cast fails: junk text, or missing when required."""
    return F.expr(double_fails_sql(c, required))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

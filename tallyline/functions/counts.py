"""Case counts: text and 64-bit values to 32-bit integers.

Counts arrive as text written by different tools (``12``, ``12.0``, ``1e3``,
`` 7 ``) next to junk (``abc``, ``1,204``, ``nan``).  A value converts when it
is a finite decimal number, optionally signed, with a fraction or exponent and
surrounding whitespace; it is truncated toward zero and must fit in 32 bits.
Anything else is null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: sign, digits with optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
SIGN_AND_DIGITS = r"\A\s*([+-]?[0-9]*)"
SIGNED_PARTS = r"\A\s*([+-]?)0*([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)\s*\z"
# What most counts look like: few enough digits to fit, and perhaps a fraction.
PLAIN_PATTERN = r"\A-?[0-9]{1,9}(\.[0-9]*)?\z"
# No count below 2^31 has more digits than this.
COUNT_DIGITS = 11

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with_exponent(text: Column) -> Column:
    """The integer digits of a number with an exponent, found by moving the point in its text."""
    sign, whole, fraction, power = (F.regexp_extract(text, SIGNED_PARTS, k) for k in (1, 2, 3, 4))
    shift = F.coalesce(power.try_cast("int"), F.when(power.startswith("-"), -(10**9)).otherwise(10**9))
    digits = F.concat(whole, fraction)
    keep = F.length(whole) + shift
    leading_zeros = F.length(digits) - F.length(F.regexp_replace(digits, r"\A0+", ""))
    too_large = keep - leading_zeros > COUNT_DIGITS
    moved = F.when(keep <= 0, "0").otherwise(F.rpad(F.substring(digits, F.lit(1), keep), F.least(keep, F.lit(400)), "0"))
    return F.when(F.regexp_replace(digits, "0", "") == "", "0").when(~too_large, F.concat(sign, moved))


def _by_pattern(text: Column) -> Column:
    """The digits before the decimal point as INT, for numbers in any notation."""
    digits = F.regexp_extract(text, SIGN_AND_DIGITS, 1)
    plain = F.when(digits.isin("", "+", "-"), "0").otherwise(digits)
    whole = F.when(text.rlike("[eE]"), _with_exponent(text)).otherwise(plain)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), whole.try_cast("int"))


def text_to_int(text: Column | str) -> Column:
    """INT from decimal text, truncated toward zero; null when not a finite
    number or outside the 32-bit range.

    Only the digits before the decimal point are converted, so a long
    fraction cannot round the result up.  Most counts are plain numbers; the
    patterns for all others stand in a ``transform``, which keeps them out of the
    code generated for the rows: with them it grows too long for the JVM to compile.
    """
    text = _col(text)
    plain = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(PLAIN_PATTERN), plain).when(text != "", F.transform(F.array(text), _by_pattern)[0])


def long_to_int(value: Column | str) -> Column:
    """INT from a 64-bit integer; null outside the 32-bit range."""
    value = _col(value)
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))

"""Count parsing against a brute-force version built on Python's Decimal."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyline.functions.counts import text_to_int

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def brute_force(text):
    if text is None:
        return None
    core = text.strip(" \t\n\r")
    if not NUMBER.fullmatch(core):
        return None
    try:
        value = int(Decimal(core))  # int() truncates toward zero
    except (InvalidOperation, OverflowError):
        return None
    return value if -(2**31) <= value <= 2**31 - 1 else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=12)


@st.composite
def numeric_text(draw):
    sign = draw(st.sampled_from(["", "+", "-"]))
    whole = draw(digits)
    frac = draw(st.one_of(st.just(""), st.just("."), digits.map(lambda d: "." + d)))
    exp = draw(st.one_of(st.just(""), st.integers(-30, 30).map(lambda e: f"e{e}"),
                         st.integers(-5, 5).map(lambda e: f"E+{abs(e)}")))
    pad = draw(st.sampled_from(["", " ", "\t", "  "]))
    return f"{pad}{sign}{whole}{frac}{exp}{pad}"


junk = st.sampled_from(["", "abc", "N/A", "1,204", "nan", "NaN", "inf", "-Infinity", "1d", "0x1p3",
                        "12 3", "--1", "1e", ".", "e3", "½", "١٢"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), numeric_text(), junk), min_size=1, max_size=60))
def test_text_to_int_matches_decimal_truncation(spark, texts):
    # Count text generated for the test, including junk.
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", text_to_int("t").alias("n")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_force(t), repr(t)

"""Message classification against a brute-force decoder built on Python's json module."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyline.functions.messages import classify_messages

FIELDS = ("state", "date", "deaths", "confirmed")
INT32 = (-(2**31), 2**31 - 1)


def brute_force(body):
    """(outcome, state, date, deaths, confirmed, present) as the rules state them."""
    if body is None:
        return ("malformed",)
    try:
        obj = json.loads(body)
    except ValueError:
        return ("malformed",)
    if not isinstance(obj, dict):
        return ("malformed",)
    for m in ("deaths", "confirmed"):
        v = obj.get(m)
        if v is not None and not (type(v) is int and INT32[0] <= v <= INT32[1]):
            return ("malformed",)

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))

    state, date = text(obj.get("state")), text(obj.get("date"))
    present = sorted(k for k in obj if k in FIELDS)
    outcome = "missing_key" if state in (None, "") or date in (None, "") else "valid"
    return (outcome, state, date, obj.get("deaths"), obj.get("confirmed"), present)


# Key fields hold text, integers, booleans or null; a fractional number as a
# key reads as Spark's number text, which need not match the digits as written.
key_values = st.one_of(
    st.none(), st.booleans(),
    st.integers(-(2**40), 2**40),
    st.text(max_size=6),
    st.sampled_from(["", " ", "2021-03-02", "2020-4-7", "QX", " qx", "São Paulo", 'a"b']),
)
measure_values = st.one_of(
    st.none(), st.booleans(),
    st.integers(-(2**40), 2**40),
    st.integers(INT32[0], INT32[1]),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=4),
)
objects = st.fixed_dictionaries({}, optional={
    "state": key_values, "date": key_values, "deaths": measure_values, "confirmed": measure_values,
    "source": st.text(max_size=4), "note": st.text(max_size=12),
})


@st.composite
def bodies(draw):
    body = json.dumps(draw(objects), ensure_ascii=draw(st.booleans()))
    how = draw(st.sampled_from(["as is", "as is", "as is", "truncate", "single quotes", "trailing", "array", "string"]))
    if how == "truncate":
        return body[: draw(st.integers(0, max(0, len(body) - 1)))]
    if how == "single quotes":
        return body.replace('"', "'") if '"' in body else "{'state':'QX'}"
    if how == "trailing":
        return body + " x"
    if how == "array":
        return f"[{body}]"
    if how == "string":
        return json.dumps(body)
    return body


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), bodies()), min_size=1, max_size=40))
def test_classification_matches_python_json(spark, messages):
    # Message bodies generated for the test, many deliberately broken.
    df = spark.createDataFrame([(i, b) for i, b in enumerate(messages)], "seq long, value string")
    got = {}
    for r in classify_messages(df).collect():
        if r.outcome == "malformed":
            got[r.seq] = ("malformed",)
        else:
            got[r.seq] = (r.outcome, r.state, r.date, r.deaths, r.confirmed, list(r._present))
    for i, body in enumerate(messages):
        assert got[i] == brute_force(body), body

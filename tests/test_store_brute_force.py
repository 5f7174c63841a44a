"""The store merge against replaying messages one by one onto a Python dict."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyline.functions.messages import classify_messages
from tallyline.operators.store import message_patches, public_view, upsert_merge
from tallyline.streaming.consumer import valid_of

KEYS = [("SP", "2021-03-01"), ("SP", "2021-03-02"), ("RJ", "2021-03-01"), ("qx", "2021-3-1")]
measure = st.one_of(st.none(), st.integers(-5, 10**6))

stored = st.lists(st.tuples(
    st.sampled_from(KEYS),
    st.dictionaries(st.sampled_from(["deaths", "confirmed"]), measure),
), max_size=4, unique_by=lambda r: r[0])

messages = st.lists(st.tuples(
    st.sampled_from(KEYS),
    st.dictionaries(st.sampled_from(["deaths", "confirmed", "source"]), measure),
), max_size=12)


def replay(base, msgs):
    """Apply each message, in seq order, as a field-level update."""
    store = {key: dict(fields) for key, fields in base}
    for key, fields in msgs:
        record = store.setdefault(key, {})
        record.update({k: v for k, v in fields.items() if k in ("deaths", "confirmed")})
    return {
        key: (r.get("deaths"), r.get("confirmed"), sorted({"state", "date", *r}))
        for key, r in store.items()
    }


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored, messages)
def test_merge_equals_one_by_one_replay(spark, base, msgs):
    # Stores and messages generated for the test.
    base_df = spark.createDataFrame(
        [(s, d, f.get("deaths"), f.get("confirmed"), ["state", "date", *f]) for (s, d), f in base],
        "state string, date string, deaths int, confirmed int, _present array<string>")
    bodies = [(i + 1, json.dumps({"state": s, "date": d, **f})) for i, ((s, d), f) in enumerate(msgs)]
    topic = spark.createDataFrame(bodies, "seq long, value string")
    merged = public_view(upsert_merge(base_df, message_patches(valid_of(classify_messages(topic)))))
    got = {(r.state, r.date): (r.deaths, r.confirmed, list(r._present)) for r in merged.collect()}
    assert got == replay(base, msgs)

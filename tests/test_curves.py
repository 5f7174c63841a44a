"""Curve repair against trying every pool, and the backfill's own law."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from tallyline.operators.curves import never_falling
from tallyline.operators.store import message_patches, public_view, upsert_merge
from tallyline.plans.curve_jobs import missing_history, publish_missing_history
from tallyline.functions.messages import classify_messages
from tallyline.sources.topic import read_topic
from tallyline.streaming.consumer import valid_of


@given(st.lists(st.integers(-(2**31), 2**31 - 1), max_size=12))
def test_the_closest_curve_that_never_falls(values):
    def mean(i, j):
        return sum(values[i:j + 1]) / (j - i + 1)

    n = len(values)
    want = [max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k in range(n)]
    got = never_falling(values)
    assert all(abs(a - b) <= 1e-6 * max(1, abs(b)) for a, b in zip(got, want, strict=True))
    assert never_falling(sorted(values)) == sorted(values)


def test_nothing_is_missing_once_it_was_published(spark, scratch):
    # Lines and a store made up for the test: a revision, an explicit null, a never-set field, a refused date.
    lines = [(1, "A", None, "2021-01-01", "5", "7"), (2, "A", "", "2021-01-01", "6.9", "7"), (3, "B", None, "2021-01-02", "x", "1"),
             (4, "C", None, "2021-01-03", "3", None), (5, "C", "town", "2021-01-04", "9", "9"), (6, "D", None, "2021-02-30", "1", "1")]
    extract = spark.createDataFrame(lines, "line_no long, state string, city string, date string, deaths string, confirmed string")
    store = spark.createDataFrame([("A", "2021-01-01", 5, 7, ["deaths", "confirmed"]), ("C", "2021-01-03", 3, 8, ["deaths"])],
                                  "state string, date string, deaths int, confirmed int, _present array<string>")
    missing = missing_history(extract, store)
    assert sorted(map(tuple, missing.drop("line_no").collect())) == [
        ("A", "2021-01-01", "update", 6, 7, 5, 7), ("B", "2021-01-02", "insert", None, 1, None, None)]
    assert publish_missing_history(missing, f"{scratch}/topic") == 2
    sent = message_patches(valid_of(classify_messages(read_topic(spark, f"{scratch}/topic"))))
    assert missing_history(extract, public_view(upsert_merge(store, sent))).count() == 0

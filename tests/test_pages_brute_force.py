"""Crawl cutoff, crawl outcomes and strict dates against brute-force versions."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyline.functions.dates import strict_date
from tallyline.operators.pages import crawl_outcomes, page_cutoff

CAP = 6


def walk(rows):
    """Per crawl, the highest page the crawl keeps, by walking its pages in order."""
    keep = {}
    for crawl in {c for c, *_ in rows}:
        pages = sorted({p for c, p, *_ in rows if c == crawl})
        upto = CAP
        for p in pages:
            here = [(s, n) for c, q, s, n in rows if c == crawl and q == p]
            if any(s is None or s >= 400 for s, _ in here):
                upto = min(upto, p - 1)
                break
            if any(n is None or n == "" for _, n in here):
                upto = min(upto, p)
                break
        keep[crawl] = upto
    return keep


page_rows = st.lists(st.tuples(
    st.integers(1, 4),
    st.integers(1, 9),
    st.one_of(st.none(), st.sampled_from([200, 200, 200, 301, 404, 429, 500])),
    st.sampled_from(["next", "next", "next", "", None]),
), min_size=1, max_size=40)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(page_rows)
def test_cutoff_and_outcomes_match_a_page_walk(spark, rows):
    # Crawl pages generated for the test: gaps, repeats and failures anywhere.
    df = spark.createDataFrame([(c, p, s, n, []) for c, p, s, n in rows],
                               "crawl_id long, page_no int, status int, next string, results array<string>")
    keep = walk(rows)
    want = sorted((c, p) for c, p, *_ in rows if p <= keep[c])
    got = sorted((r.crawl_id, r.page_no) for r in page_cutoff(df, max_pages=CAP).collect())
    assert got == want
    outcomes = {r.crawl_id: r for r in crawl_outcomes(df, max_pages=CAP).collect()}
    for crawl, upto in keep.items():
        pages = {p for c, p, *_ in rows if c == crawl}
        assert outcomes[crawl].pages_kept == len({p for p in pages if p <= upto})


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(
    st.dates(dt.date(1000, 1, 1), dt.date(9999, 12, 31)).map(lambda d: d.isoformat()),
    st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.text(alphabet="0123456789-/ T:", max_size=12),
), min_size=1, max_size=60))
def test_strict_date_matches_python_dates(spark, texts):
    # Date text generated for the test, many of them impossible days.
    def brute_force(t):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return None
        try:
            return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
        except ValueError:
            return None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", strict_date("t").alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_force(t), t

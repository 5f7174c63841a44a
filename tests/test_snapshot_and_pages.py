"""Latest rows per key, place levels, the crawl cutoff and record flattening."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.operators.latest import latest_rows, max_per_key
from tallyline.operators.levels import parent_level_rows
from tallyline.operators.pages import crawl_outcomes, page_cutoff, page_records, records_to_table
from tallyline.operators.union import union_batches
from tallyline.plans.snapshot_jobs import latest_snapshot, snapshot_messages
from tallyline.sources.pages_json import read_pages_json

# An extract made up for the test: ties, null keys and dates, city rows,
# malformed dates and counts, and a city name with doubled quotes.
CASES = [
    (1, "SP", None, "2021-03-01", "100.0", "1000"),
    (2, "SP", None, "2021-03-02", "120.0", "1100"),
    (3, "SP", "Campinas", "2021-03-03", "9.0", "90"),
    (4, "RJ", None, "2021-03-01", "50.0", "500"),
    (5, "RJ", None, "2021-03-01", "55.0", "510"),
    (6, "MG", None, "2021-02-28", None, "300"),
    (7, None, None, "2021-03-02", "7.0", "70"),
    (8, "AC", None, None, "3.0", "30"),
    (9, "BA", "Salvador", "2021-03-02", "20.0", "200"),
    (10, "AM", "", "2021-03-02", "50.0", None),
    (11, "AM", None, "2021-02-30", "abc", "1"),
    (12, "RO", 'Vila "Nova", Sul', "2021-03-02", "1.0", "5"),
    (13, "GO", " ", "2021-03-05", "4", "4"),
]


def _extract(spark):
    return spark.createDataFrame(
        CASES, "line_no long, state string, city string, date string, deaths string, confirmed string")


def test_parent_level_rows_keep_null_and_empty_city(spark):
    got = sorted(r.line_no for r in parent_level_rows(_extract(spark)).collect())
    assert got == [1, 2, 4, 5, 6, 7, 8, 10, 11]


def test_max_per_key_keeps_null_groups(spark):
    df = parent_level_rows(_extract(spark))
    groups = {r.state: r.latest_date for r in max_per_key(df, order="date").collect()}
    assert set(groups) == {"SP", "RJ", "MG", None, "AC", "AM"}
    assert groups["AC"] is None


def test_latest_snapshot_keeps_ties_and_drops_nulls(spark):
    rows = latest_snapshot(_extract(spark)).collect()
    assert sorted(r.seq for r in rows) == [2, 4, 5, 6, 10]
    by_seq = {r.seq: r for r in rows}
    assert by_seq[2].deaths == 120 and by_seq[6].deaths is None and by_seq[10].confirmed is None


def test_latest_rows_is_per_exact_key(spark):
    df = spark.createDataFrame([(1, "QX", 1), (2, "qx", 5), (3, " QX", 3), (4, "QX", 2)], "seq int, state string, d int")
    assert sorted(r.seq for r in latest_rows(df, ("state",), "d").collect()) == [2, 3, 4]


def test_snapshot_messages_carry_line_and_key(spark):
    msgs = {r.seq: r for r in snapshot_messages(latest_snapshot(_extract(spark))).collect()}
    assert msgs[2].key == "SP"
    assert msgs[2].value == '{"state":"SP","deaths":120,"confirmed":1100,"date":"2021-03-02"}'
    assert '"deaths":null' in msgs[6].value


# Crawls made up for the test, one per way a crawl ends (cap 3).
PAGES = [
    (1, 1, 200, "n"), (1, 2, 200, "n"), (1, 3, 200, "n"), (1, 4, 200, "n"),
    (2, 1, 200, "n"), (2, 2, 200, None), (2, 3, 200, "n"),
    (3, 1, 200, "n"), (3, 2, 429, None), (3, 3, 200, "n"),
    (4, 1, 401, None),
    (5, 1, 200, "n"), (5, 3, 200, ""), (5, 3, 200, ""),
    (6, 1, 200, "n"), (6, 2, None, "n"),
    (7, 1, 200, "n"), (7, 2, 200, "n"),
]


def _pages(spark):
    rec = "array<struct<state:string,city:string,date:string,deaths:bigint>>"
    rows = [(c, p, s, n, [("S%d" % c, None, "2021-01-0%d" % p, p), ("S%d" % c, "x", None, None)])
            for c, p, s, n in PAGES]
    return spark.createDataFrame(rows, f"crawl_id long, page_no int, status int, next string, results {rec}")


def test_page_cutoff_stop_rules(spark):
    kept = sorted((r.crawl_id, r.page_no) for r in page_cutoff(_pages(spark), max_pages=3).collect())
    assert kept == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (5, 1), (5, 3), (5, 3), (6, 1), (7, 1), (7, 2)]


def test_crawl_outcomes(spark):
    got = {r.crawl_id: (r.pages_kept, r.stop_page, r.stop_reason)
           for r in crawl_outcomes(_pages(spark), max_pages=3).collect()}
    assert got == {
        1: (3, None, "cap"), 2: (2, 2, "last_page"), 3: (1, 2, "failed"), 4: (0, 1, "failed"),
        5: (2, 3, "last_page"), 6: (1, 2, "failed"), 7: (2, None, "truncated"),
    }


def test_page_records_positions_and_missing_fields(spark):
    recs = page_records(_pages(spark).where("crawl_id = 1 AND page_no = 2")).orderBy("item").collect()
    assert [r.item for r in recs] == [1, 2]
    assert recs[0].place_type is None and recs[0].deaths == 2 and recs[1].city == "x"


def test_records_to_table_from_json_pages(spark, scratch):
    # Saved pages made up for the test; the second page has an extra field and misses others.
    path = f"{scratch}/pages.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"crawl_id":1,"page_no":1,"status":200,"next":"x","results":[{"state":"SP","city":null,"date":"2021-01-01","deaths":3}]}\n')
        f.write('{"crawl_id":1,"page_no":2,"status":200,"next":null,"results":[{"state":"RJ","confirmed":7,"source":"api"}]}\n')
        f.write('{"crawl_id":1,"page_no":3,"status":200,"next":null,"results":[{"state":"MG"}]}\n')
    pages = read_pages_json(spark, path)
    table = records_to_table(page_cutoff(pages, max_pages=40))
    assert table.columns[:5] == ["state", "city", "place_type", "city_code", "date"]
    rows = sorted(table.collect(), key=lambda r: r.state)
    assert [r.state for r in rows] == ["RJ", "SP"]
    assert rows[0].confirmed == 7 and rows[0].deaths is None and rows[1].deaths == 3


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 2.5)], "b string, c double")
    rows = union_batches(a, b, a).orderBy(F.col("b")).collect()
    assert [(r.a, r.b, r.c) for r in rows] == [(1, "x", None), (1, "x", None), (None, "y", 2.5)]


def test_extract_records_are_numbered_densely_in_extract_order(spark):
    from tallyline.plans.extract_jobs import extract_records

    pages = _pages(spark).withColumn("fetched_at", F.lit(None).cast("timestamp"))
    kept = page_cutoff(_pages(spark), max_pages=3)
    rows = extract_records(pages, max_pages=3).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 2 * kept.count() + 1))
    # Two records per kept page: the region record (page's date) comes before the city record.
    assert [r.city for r in rows[:2]] == [None, "x"] and rows[0].date == "2021-01-01"


def test_a_revised_value_in_a_second_publish_wins(spark, scratch):
    from tallyline.plans.snapshot_jobs import publish_latest_snapshot
    from tallyline.sources.store import read_store, store_at
    from tallyline.sources.topic import topic_stream
    from tallyline.streaming.consumer import run_consumer

    def extract(line, deaths):
        return spark.createDataFrame([(line, "SP", None, "2021-01-01", deaths, "1")],
                                     "line_no long, state string, city string, date string, deaths string, confirmed string")

    store = store_at(f"{scratch}/store")
    for line, deaths in ((900, "120"), (100, "125")):
        publish_latest_snapshot(extract(line, deaths), f"{scratch}/topic")
        run_consumer(topic_stream(spark, f"{scratch}/topic"), store, f"{scratch}/ck")
    assert [r.deaths for r in read_store(spark, store).collect()] == [125]


def test_of_page_copies_the_larger_count_wins(spark, scratch):
    from datetime import datetime

    from tallyline.plans.chain_jobs import run_chain
    from tallyline.sources.pages_json import PAGE_SCHEMA

    def page(*counts):
        records = [(s, None, "state", None, "2021-01-01", d, c, None, None) for s, d, c in counts]
        return (1, 1, 200, None, datetime(2021, 1, 2), records)

    copies = [page(("AA", 9000, 1), ("BB", 7000, 5), ("CC", 6000, None)), page(("AA", 10000, 1), ("BB", None, 9), ("CC", 6000, 3))]
    for n, pages in enumerate((copies, copies[::-1])):
        report = run_chain(spark, spark.createDataFrame(pages, PAGE_SCHEMA), f"{scratch}/{n}", 5000).collect()
        assert [(r.state, r.deaths, r.confirmed) for r in report] == [("AA", 10000, 1), ("BB", 7000, 5), ("CC", 6000, 3)]


def test_the_extract_is_written_by_several_tasks(spark, scratch):
    import glob

    from tallyline.plans.extract_jobs import extract_crawl_to_csv
    from tallyline.sources.pages_json import PAGE_SCHEMA

    record = ("SP", None, "state", "35", "2021-01-01", 1, 2, 3, 0.5)
    pages = spark.createDataFrame([(c, 1, 200, None, None, [record]) for c in range(40)], PAGE_SCHEMA).repartition(4)
    # So few rows would fit one task; Spark may join its small partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert extract_crawl_to_csv(pages, f"{scratch}/csv").rows == 40
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/csv/part-*")) > 1


def test_pages_saved_as_json_come_back_also_when_all_failed(spark, scratch):
    from datetime import datetime

    from tallyline.sources.pages_json import PAGE_SCHEMA, read_pages_json, write_pages_json

    at = datetime(2021, 1, 1, 2, 3, 4, 123456)
    failed = spark.createDataFrame([(1, 1, None, None, at, None)], PAGE_SCHEMA)
    full = spark.createDataFrame([(1, 2, 200, " x", at, [(" SP", None, None, None, None, 2**40, None, None, 0.1)]), (1, 3, 200, "", at, [])], PAGE_SCHEMA)
    for name, pages in (("failed", failed), ("full", full)):
        write_pages_json(pages, f"{scratch}/{name}")
        assert sorted(read_pages_json(spark, f"{scratch}/{name}").collect()) == sorted(pages.collect())

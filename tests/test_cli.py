"""The command line runs the four jobs end to end on made-up pages."""

from __future__ import annotations

from tallyline.__main__ import main
from tallyline.sources.saved_queries import read_saved_queries
from tallyline.sources.store import read_store, store_at


def _pages(spark, path):
    # Pages made up for the test: two crawls, the second failing on its second page.
    rec = "array<struct<state:string,city:string,place_type:string,city_code:string,date:string,deaths:bigint,confirmed:bigint,estimated_population:bigint,death_rate:double>>"
    rows = [
        (1, 1, 200, "n", [("SP", None, "state", "35", "2021-03-01", 9000, 90000, 1, 0.1),
                          ("SP", "Campinas", "city", "3509502", "2021-03-02", 50, 500, 1, 0.1)]),
        (1, 2, 200, None, [("SP", None, "state", "35", "2021-03-02", 9100, 91000, 1, 0.1),
                           ("RJ", None, "state", "33", "2021-03-02", 4000, 40000, 1, 0.1)]),
        (2, 1, 200, "n", [("MG", None, "state", "31", "2021-03-02", 6000, 60000, 1, 0.1)]),
        (2, 2, 500, None, [("BA", None, "state", "29", "2021-03-02", 7000, 70000, 1, 0.1)]),
    ]
    spark.createDataFrame(rows, f"crawl_id long, page_no int, status int, next string, results {rec}").write.parquet(path)


def test_four_stages(spark, scratch, capsys):
    _pages(spark, f"{scratch}/pages")
    assert main(["extract", "--pages", f"{scratch}/pages", "--out", f"{scratch}/extract"]) == 0
    assert main(["publish", "--extract", f"{scratch}/extract", "--topic", f"{scratch}/topic"]) == 0
    assert main(["consume", "--topic", f"{scratch}/topic", "--store", f"{scratch}/store",
                 "--checkpoint", f"{scratch}/ck", "--rejects", f"{scratch}/rejects"]) == 0
    assert main(["query", "--store", f"{scratch}/store", "--threshold", "5000", "--save", f"{scratch}/log"]) == 0
    out = capsys.readouterr().out
    assert "5 records written" in out and "3 messages published" in out
    assert "Estado: SP, Mortes: 9100, Casos Confirmados: 91000, Data: 2021-03-02" in out
    assert "Estado: MG, Mortes: 6000" in out and "BA" not in out
    stored = {(r.state, r.date) for r in read_store(spark, store_at(f"{scratch}/store")).collect()}
    assert stored == {("SP", "2021-03-02"), ("RJ", "2021-03-02"), ("MG", "2021-03-02")}
    saved = read_saved_queries(spark, f"{scratch}/log").collect()
    assert len(saved) == 1 and [r.state for r in saved[0].results] == ["SP", "MG"]


def test_query_refuses_a_non_integer_threshold(spark, scratch, capsys):
    assert main(["query", "--store", f"{scratch}/store", "--threshold", "12.5"]) == 2
    assert "must be an integer" in capsys.readouterr().err


def test_compact(spark, scratch, capsys):
    store_dir = f"{scratch}/store"
    spark.createDataFrame([("SP", "2021-03-02", 1, 2, ["confirmed", "date", "deaths", "state"])],
                          "state string, date string, deaths int, confirmed int, _present array<string>"
                          ).write.parquet(f"{scratch}/base")
    assert main(["compact", "--store", store_dir, "--base", f"{scratch}/base", "--out", f"{scratch}/new"]) == 0
    assert "store written to" in capsys.readouterr().out
    rows = read_store(spark, store_at(f"{scratch}/later", base=f"{scratch}/new")).collect()
    assert [(r.state, r.deaths, r.confirmed) for r in rows] == [("SP", 1, 2)]


def test_extract_keeps_the_old_extract_when_nothing_is_kept(spark, scratch, capsys):
    import os

    _pages(spark, f"{scratch}/pages")
    assert main(["extract", "--pages", f"{scratch}/pages", "--out", f"{scratch}/extract"]) == 0
    before = sorted(os.listdir(f"{scratch}/extract"))
    # Pages made up for the test: every crawl fails on its first page.
    rec = "array<struct<state:string,date:string,deaths:bigint>>"
    spark.createDataFrame([(1, 1, 503, None, [("SP", "2021-03-01", 1)]), (2, 1, None, "n", None)],
                          f"crawl_id long, page_no int, status int, next string, results {rec}"
                          ).write.parquet(f"{scratch}/failed")
    assert main(["extract", "--pages", f"{scratch}/failed", "--out", f"{scratch}/extract"]) == 0
    assert "no records kept; nothing written" in capsys.readouterr().out
    assert sorted(os.listdir(f"{scratch}/extract")) == before

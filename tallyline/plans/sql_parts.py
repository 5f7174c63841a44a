"""DuckDB expressions shared by the reference SQL of the queries.

The reference SQL states, independently of Spark, what a query returns over
the same tables; tests run it in DuckDB and compare.  These helpers spell the
common rules once: strict dates, decimal-text counts, region levels, crawl
cutoffs, message classification and the field-level store fold.
"""

from __future__ import annotations


def strict_date(x: str) -> str:
    """DATE from exact ``yyyy-MM-dd`` text, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def text_count(x: str) -> str:
    """INTEGER from decimal text, truncated toward zero, else NULL."""
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return (f"(CASE WHEN regexp_full_match({x}, '{pattern}') "
            f"THEN TRY_CAST(trunc(TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS INTEGER) END)")


def region_level(city: str = "city") -> str:
    return f"({city} IS NULL OR {city} = '')"


def kept_pages(max_pages: int = 40) -> str:
    """``api_pages`` rows the crawl cutoff keeps."""
    return f"""(SELECT p.* FROM api_pages p JOIN (
        SELECT crawl_id, LEAST(COALESCE(MIN(CASE WHEN status IS NULL OR status >= 400 THEN page_no - 1
                                                   WHEN next IS NULL OR next = '' THEN page_no END),
                                        {max_pages}), {max_pages}) AS keep_upto
        FROM api_pages GROUP BY crawl_id) s ON p.crawl_id = s.crawl_id
      WHERE p.page_no <= s.keep_upto)"""


def latest_snapshot() -> str:
    """Region-level ``case_reports`` lines on their state's latest valid date."""
    return f"""(WITH t AS (
        SELECT line_no AS seq, state, {strict_date('date')} AS date,
               {text_count('deaths')} AS deaths, {text_count('confirmed')} AS confirmed
        FROM case_reports WHERE {region_level()}),
      v AS (SELECT * FROM t WHERE state IS NOT NULL AND date IS NOT NULL),
      m AS (SELECT state, MAX(date) AS latest FROM v GROUP BY state)
      SELECT v.seq, v.state, v.deaths, v.confirmed, v.date FROM v JOIN m ON v.state = m.state AND v.date = m.latest)"""


def classified_messages() -> str:
    """``topic_messages`` with decoded fields, presence flags and ``outcome``."""
    def measure_ok(f: str) -> str:
        t = f"json_type(j, '$.{f}')"
        return (f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') AND "
                f"CAST(json_extract(j, '$.{f}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))")
    # JSON functions raise on invalid input even in branches not taken, so
    # they only ever see ``j``: the body when it is a JSON object, else '{}'.
    return f"""(WITH p AS (
        SELECT seq, key, value, CASE WHEN COALESCE(json_valid(value), false) THEN value ELSE 'null' END AS parsed
        FROM topic_messages),
      o AS (SELECT seq, key, value, json_type(parsed) = 'OBJECT' AS obj,
                   CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed ELSE '{{}}' END AS j
            FROM p),
      c AS (SELECT *, NOT obj OR NOT ({measure_ok('deaths')} AND {measure_ok('confirmed')}) AS malformed FROM o),
      d AS (SELECT seq, key, value, malformed,
              CASE WHEN NOT malformed THEN json_extract_string(j, '$.state') END AS state,
              CASE WHEN NOT malformed THEN json_extract_string(j, '$.date') END AS date,
              CASE WHEN NOT malformed THEN CAST(json_extract(j, '$.deaths') AS INTEGER) END AS deaths,
              CASE WHEN NOT malformed THEN CAST(json_extract(j, '$.confirmed') AS INTEGER) END AS confirmed,
              CASE WHEN NOT malformed THEN list_sort(list_distinct(list_filter(json_keys(j),
                   lambda k: k IN ('state', 'date', 'deaths', 'confirmed')))) END AS _present
            FROM c)
      SELECT *,
        CASE WHEN malformed THEN 'malformed'
             WHEN state IS NULL OR state = '' OR date IS NULL OR date = '' THEN 'missing_key'
             ELSE 'valid' END AS outcome
      FROM d)"""


BASE_SEQ = -(2**63)


def store_writes_from_case_store() -> str:
    """Writes of the stored rows: set fields get the lowest order."""
    return f"""SELECT state, date, deaths, confirmed,
          CASE WHEN list_contains(_present, 'deaths') THEN {BASE_SEQ} END AS dseq,
          CASE WHEN list_contains(_present, 'confirmed') THEN {BASE_SEQ} END AS cseq,
          list_contains(_present, 'state') AS hs, list_contains(_present, 'date') AS hd
        FROM case_store"""


def store_writes_from_messages() -> str:
    """Writes of the valid topic messages, ordered by ``seq``."""
    return f"""SELECT state, date, deaths, confirmed,
          CASE WHEN list_contains(_present, 'deaths') THEN seq END AS dseq,
          CASE WHEN list_contains(_present, 'confirmed') THEN seq END AS cseq,
          true AS hs, true AS hd
        FROM {classified_messages()} WHERE outcome = 'valid'"""


def folded_store(writes: str) -> str:
    """One row per key; each measure from its highest-ordered write (explicit nulls win)."""
    return f"""(WITH w AS ({writes}),
      k AS (SELECT state, date, MAX(dseq) AS dseq, MAX(cseq) AS cseq, bool_or(hs) AS hs, bool_or(hd) AS hd
            FROM w GROUP BY state, date)
      SELECT k.state, k.date, d.deaths, c.confirmed,
        list_filter([CASE WHEN k.cseq IS NOT NULL THEN 'confirmed' END, CASE WHEN k.hd THEN 'date' END,
                     CASE WHEN k.dseq IS NOT NULL THEN 'deaths' END, CASE WHEN k.hs THEN 'state' END],
                    lambda x: x IS NOT NULL) AS _present
      FROM k
      LEFT JOIN w d ON d.state = k.state AND d.date = k.date AND d.dseq = k.dseq
      LEFT JOIN w c ON c.state = k.state AND c.date = k.date AND c.cseq = k.cseq)"""


def merged_store() -> str:
    """``case_store`` with every valid topic message applied."""
    return folded_store(f"{store_writes_from_case_store()} UNION ALL {store_writes_from_messages()}")


def latest_per_state(store: str) -> str:
    """Per state, the store row on its latest valid date."""
    return f"""(WITH s AS (SELECT *, {strict_date('date')} AS day FROM {store} s0),
      m AS (SELECT state, MAX(day) AS latest FROM s WHERE day IS NOT NULL AND state IS NOT NULL GROUP BY state)
      SELECT s.state, s.date, s.deaths, s.confirmed FROM s JOIN m ON s.state = m.state AND s.day = m.latest)"""


def threshold_report(store: str, threshold: int, measure: str = "deaths", ties: str = "state, date") -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY {measure} DESC, {ties}) AS INTEGER) AS position,
          state, deaths, confirmed, date
        FROM {store} r WHERE {measure} > {threshold}"""

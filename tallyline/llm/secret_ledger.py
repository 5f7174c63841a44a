"""Secret scans that read every distinct text once per version of the rules.

Texts are addressed by the hash of their content (a blob).  A ledger remembers
which blobs were scanned under which rules and what was found, so a scan reads
only blobs that are new or were last scanned under other rules, and joins the
findings back to every row that holds, or ever held, the blob.  All
work is done by built-in functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.staging import staged
from tallyline.session import work_dir

#: Changes whenever a rule does: findings under other versions are not reused.
RULES_VERSION = "3"
#: Kind, pattern, and the group whose length must reach the last value.  Matches
#: are the leftmost, non-overlapping ones; too short ones are dropped afterwards
#: where a stricter pattern would match elsewhere.
BASE_RULES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
#: What separates the lines of a key: line ends, also escaped ones, and the marks of quoted or indented lines.
_BREAK = r"""(?:[\s"'+,>#*|-]|\\[nrt]){1,40}+"""
#: A private key from its first line to its last one.  Without a last line it
#: ends with its base64 lines, of which only the final one may be short.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-{1,4}+[^-]++)*+-{5,9}END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_BREAK}[A-Z][A-Za-z-]{{2,30}}+: [^\r\n\\]{{1,200}}+){{0,5}}+(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)++(?:{_BREAK}[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:$|[\r\n\\\x22\x27])))?+)?+"
)
#: Public token formats of code hosts and chat services, signed web tokens and private keys.
FORMAT_RULES = (
    ("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    ("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    ("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", 0, 35),
    ("private_key", PRIVATE_KEY, 0, 27),
)
RULES = (*BASE_RULES, *FORMAT_RULES)
#: What every match of any rule contains.
TRIGGER = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{32}|gh[pousr]_|xox[abprs]-|eyJ|PRIVATE KEY"
SPAN = "struct<start: int, rank: int, end: int>"
MASK = "[SECRET]"


def _spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of one rule in code points: matches and the pieces between them give the positions."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), matches.alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["before"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(
            end.alias("at"), F.when(F.length(piece["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    return F.when(F.size(matches) > 0, F.aggregate(found, start, add, lambda s: s["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(text: Column) -> Column:
    """All spans in ``text``, ordered by start and then by rule."""
    every = F.concat(*[_spans(text, rank, *rule[1:]) for rank, rule in enumerate(RULES)])
    return F.when(text.rlike(TRIGGER), F.array_sort(every)).otherwise(F.array().cast(f"array<{SPAN}>"))


def scan_new_blobs(texts: DataFrame, ledger: str, rules_version: str = RULES_VERSION) -> DataFrame:
    """Scan the blobs of ``texts`` (``blob``, ``text``) that ``ledger`` lacks and return its rows for these rules.

    ``ledger`` is a Parquet folder of ``blob``, ``rules_version`` and ``spans``;
    a new one is started if it is missing.  A blob without secrets is
    recorded too, with no spans.
    """
    spark = texts.sparkSession
    schema = f"blob string, rules_version string, spans array<{SPAN}>"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    seen = spark.read.schema(schema).parquet(ledger).where(F.col("rules_version") == rules_version)
    unseen = texts.dropDuplicates(["blob"]).join(seen.select("blob"), "blob", "left_anti")
    unseen.select("blob", F.lit(rules_version).alias("rules_version"), find_secrets(F.col("text")).alias("spans")).write.mode("append").parquet(ledger)
    return spark.read.schema(schema).parquet(ledger).where(F.col("rules_version") == rules_version)


def _text_and_blob(docs: DataFrame) -> tuple[Column, Column]:
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    return text, F.sha2(text, 256)


def _findings(docs: DataFrame, ledger: str | None) -> DataFrame:
    """``_blob`` and ``_spans`` of the blobs of ``docs`` that hold secrets."""
    text, blob = _text_and_blob(docs)
    ledger = ledger or f"{work_dir(docs.sparkSession, 'secret-ledger')}-{uuid.uuid4().hex[:4]}"
    found = scan_new_blobs(docs.select(blob.alias("blob"), text.alias("text")), ledger)
    return staged(found.where(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).dropDuplicates(["_blob"]), "findings")


def _count_of(spans: Column, rank: int) -> Column:
    """How many spans the rule ``rank`` found.  A second parameter of the lambda would be the span's position."""
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def _joined(spans: Column) -> Column:
    kinds = F.array(*[F.lit(rule[0]) for rule in RULES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_findings(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id``, ``text``), as positions in code points.

    Columns: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, matches of
    the base rules; ``base_sha256``, the hash of their spans; ``spans``, all
    spans as ``kind:start:end``, ordered by start and then by rule.  Null texts
    are empty.  Repeated rows and null ids get a row each.  Without
    ``ledger`` a new one is started.
    """
    findings = _findings(docs, ledger)
    _, blob = _text_and_blob(docs)
    spans = F.coalesce("_spans", F.array().cast(f"array<{SPAN}>"))
    return docs.select("doc_id", blob.alias("_blob")).join(findings, "_blob", "left").select(
        "doc_id",
        *[_count_of(spans, rank).alias(f"n_{rule[0]}") for rank, rule in enumerate(BASE_RULES)],
        F.sha2(_joined(F.filter(spans, lambda s: s["rank"] < len(BASE_RULES))), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by MASK."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, F.concat(state["out"], gap, F.lit(MASK))).otherwise(state["out"]).alias("out"))

    return F.aggregate(spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def without_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; ``n_chars``, if there, follows.

    No row is dropped, and texts without secrets are unchanged.
    """
    findings = _findings(docs, ledger)
    _, blob = _text_and_blob(docs)
    found, row = F.col("_spans").isNotNull(), F.col("row")  # one column holds the row, so its names cannot clash
    # Findings grow with the corpus: the same join at every size, never a broadcast.
    masked = docs.select(F.struct("*").alias("row"), blob.alias("_blob")).join(findings.hint("merge"), "_blob", "left").withColumn(
        "masked", F.when(found, _masked(row["text"], F.col("_spans"))).otherwise(row["text"])
    )
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(found, F.length("masked").cast(docs.schema["n_chars"].dataType)).otherwise(row["n_chars"])
    return masked.select(*[changed.get(c, row[c]).alias(c) for c in docs.columns])

"""The message codec: snapshot rows to JSON bodies and back.

A message body is meant to be a JSON object with ``state``, ``date``,
``deaths`` and ``confirmed``.  Decoding classifies every body:

* ``malformed``: null, empty, not valid JSON (text after the closing brace
  included), not a JSON object, single-quoted, or a ``deaths``/``confirmed``
  that is neither null nor a JSON integer within 32 bits (``12.0``, ``1e3``
  and ``"4567"`` all fail);
* ``missing_key``: well formed, but ``state`` or ``date`` is absent, null or
  empty text;
* ``valid``: everything else.

Key fields are read as text: a JSON string as is (untrimmed), any other value
as its JSON text, so the number 0 becomes ``"0"``.  When a body repeats a
key, the last occurrence counts.  ``_present`` lists, sorted,
which of the four fields occur as keys, explicit nulls included, so a later
upsert can tell "set to null" from "not sent".

Two built-in parses do the work on the JVM side: a ``MAP<STRING, STRING>``
parse gives key presence and field text and makes sure that nothing follows the
object, and a typed parse of the two measures tells JSON integers from everything
else (a measure whose text is present but whose typed value is null was not a
32-bit integer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four fields a snapshot message carries, in sorted order.
MESSAGE_FIELDS = ("confirmed", "date", "deaths", "state")
MEASURES = ("deaths", "confirmed")

# Strict JSON: Spark accepts single-quoted strings and NaN unless told otherwise.
JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

SEAL = "seal"
# Whether VARIANT values may come from objects that repeat a name.
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())

OUTCOME_VALID = "valid"
OUTCOME_MALFORMED = "malformed"
OUTCOME_MISSING_KEY = "missing_key"


def encode_json(cols=("state", "deaths", "confirmed", "date")) -> Column:
    """JSON object text of ``cols``; null fields are written as explicit nulls."""
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


# The expressions below are SQL text: one parse each, where a tree of column calls costs a round trip per node.
_OPTIONS = "map(" + ", ".join(f"'{k}', '{v}'" for k, v in JSON_READ_OPTIONS.items()) + ")"


def _parsed(messages: DataFrame, value: str, keep) -> DataFrame:
    """``keep`` columns plus ``_fields`` (text map) and ``_typed`` (integer measures).

    The parser stops after the first complete value, so text after an object
    would go unnoticed.  The body is therefore read as the first of two objects in
    an array; the second holds the body's own hash.  Anything after the body breaks
    the array or its length, and no body can hold its own hash to forge the second object.

    The two parses sit in a one-row generator so that each body is parsed
    once: Catalyst can neither push a filter on the decoded fields below a
    generator nor inline the parse into every expression that uses it.
    """
    seal = f"string(xxhash64(`{value}`))"
    array = f"""concat('[', `{value}`, ',{{"{SEAL}":"', {seal}, '"}}]')"""
    parses = (f"inline(array(struct(from_json({array}, 'array<map<string,string>>', {_OPTIONS}) AS _sealed, "
              f"from_json(`{value}`, '{', '.join(f'{m} INT' for m in MEASURES)}', {_OPTIONS}) AS _typed)))")
    whole = f"size(_sealed) = 2 AND element_at(_sealed, 2)['{SEAL}'] = {seal}"
    names = [f"`{k}`" for k in keep]
    return messages.selectExpr(*names, parses).selectExpr(
        *names, f"CASE WHEN {whole} THEN element_at(_sealed, 1) END AS _fields", "_typed")


def _text(name: str) -> str:
    """Text of the field ``name``; when the body repeats it, which is rare, its last occurrence is searched for."""
    last = f"try_element_at(filter(map_entries(_fields), e -> e.key = '{name}'), -1).value"
    return f"CASE WHEN size(_fields) <> size(array_distinct(map_keys(_fields))) THEN {last} ELSE _fields['{name}'] END"


def _as_written(text: str, value: str, name: str) -> str:
    """``text``, or where it is a number with a fraction or exponent, its digits as the body has them."""
    digits = rf"""r'"{name}"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}}]'"""
    written = f"regexp_extract(`{value}`, {digits}, 1)"
    is_fraction = rf"{text} RLIKE r'\A-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z' AND try_cast({written} AS DOUBLE) = try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {is_fraction} THEN {written} ELSE {text} END"


def decode_messages(messages: DataFrame, value: str = "value", keep=("seq",)) -> DataFrame:
    """One row per message: ``keep`` columns, ``malformed``, the four fields and ``_present``.

    For malformed bodies every decoded column is null.
    """
    kept = (*keep, value) if value not in keep else keep
    bad_measure = " OR ".join(f"(({_text(m)}) IS NOT NULL AND _typed.{m} IS NULL)" for m in MEASURES)
    # The field names in sorted order that occur as keys, each once.
    present = f"array_intersect(array({', '.join(map(repr, MESSAGE_FIELDS))}), map_keys(_fields))"
    # A one-row generator again, so that the columns below share one look at the parsed map.
    texts = _parsed(messages, value, kept).selectExpr(
        *[f"`{k}`" for k in kept], "_typed",
        f"inline(array(struct(_fields IS NULL OR {bad_measure} AS malformed, {present} AS _names, {_text('state')} AS _state, {_text('date')} AS _date)))")
    fields = {"state": _as_written("_state", value, "state"), "date": _as_written("_date", value, "date"),
              **{m: f"_typed.{m}" for m in MEASURES}, "_present": "_names"}
    return texts.selectExpr(*[f"`{k}`" for k in keep], "malformed", *[f"CASE WHEN NOT malformed THEN {e} END AS {n}" for n, e in fields.items()])


def classify_messages(messages: DataFrame, value: str = "value", keep=("seq",)) -> DataFrame:
    """Decoded messages plus ``outcome`` (valid, malformed or missing_key) and the raw body."""
    outcome = (f"CASE WHEN malformed THEN '{OUTCOME_MALFORMED}' WHEN state IS NULL OR state = '' OR date IS NULL OR date = '' "
               f"THEN '{OUTCOME_MISSING_KEY}' ELSE '{OUTCOME_VALID}' END AS outcome")
    return decode_messages(messages, value=value, keep=(*keep, value)).selectExpr("*", outcome)


# How the schema of a VARIANT value begins, for every JSON type but numbers.
_KINDS = (("STRING", "string"), ("VOID", "null"), ("BOOLEAN", "boolean"), ("OBJECT", "object"), ("ARRAY", "array"))


def message_fields(valid: DataFrame, value: str = "value", keep=("seq", "state", "date")) -> DataFrame:
    """One row per field that a valid message holds, declared or not: ``keep``, ``place, field, kind, value``.

    ``place`` is the field's position in the body; when a name repeats, the last one
    counts.  ``value`` is the decoded text of a string, null for a JSON null, else JSON text.
    Bodies with an object that repeats a name need a session in which
    ``REPEATED_NAMES`` is true; elsewhere they give no rows.
    """
    body = F.col(value)
    entries = F.arrays_zip(
        F.map_entries(F.from_json(body, "map<string,variant>", JSON_READ_OPTIONS)).alias("typed"),
        F.map_values(F.from_json(body, _TEXT_MAP, JSON_READ_OPTIONS)).alias("text"),
    )
    schema = F.schema_of_variant("_e.typed.value")
    kind = F.lit("number")
    for prefix, name in _KINDS:
        kind = F.when(schema.startswith(prefix), F.lit(name)).otherwise(kind)
    fields = valid.select(*keep, F.posexplode(entries).alias("place", "_e")).select(
        *keep, "place", F.col("_e.typed.key").alias("field"), kind.alias("kind"), F.col("_e.text").alias("_text"), "_e")
    # The text of a fraction has passed through a double; the typed value keeps its digits.
    is_fraction = (F.col("kind") == "number") & ~F.col("_text").rlike(r"\A-?[0-9]+\z")
    return fields.select(*keep, "place", "field", "kind", F.when(is_fraction, F.to_json("_e.typed.value")).otherwise(F.col("_text")).alias("value"))

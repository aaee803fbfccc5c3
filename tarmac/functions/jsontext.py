"""JSON encoding and decoding of flight records, messages and payloads.

Validity is strict JSON: bare NaN or Infinity, single quotes, truncated text and
plain words are invalid; an object may repeat a key, and its last value counts.
A text is parsed once for its validity and all its fields, by Spark's own parser,
so no Python is involved per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schemas


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_message(col: Column | str = "value") -> Column:
    """Decode message bytes as UTF-8 text; bytes that are not valid UTF-8 give null."""
    c = _c(col)
    return F.when(F.is_valid_utf8(c), c.cast("string"))


# Ends the array that a text is parsed in. A text that closes the array itself,
# or holds several values, has no such value in second place.
_SEAL = uuid.uuid4().hex
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_OBJECT_START = r"^[ \t\r\n]*\{"

# Stands before a number that is parsed as a string, which keeps its digits as
# they are and tells it from a string.
_NUMBER = uuid.uuid4().hex
_NOT_NUMBERS = r'(?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER = rf"(?s)\G({_NOT_NUMBERS})({_JSON_NUMBER})(?=\s*(?:[,\]}}]|$))"


def is_strict_json(text: Column | str) -> Column:
    """True when the text is one strict JSON value of any type; false for null text."""
    values = F.from_json(F.concat(F.lit("["), _c(text), F.lit(f',"{_SEAL}"]')), "array<string>", _STRICT)
    return F.coalesce(F.get(values, 1) == _SEAL, F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one strict JSON object (``{}`` included)."""
    return F.coalesce(_c(text).rlike(_OBJECT_START), F.lit(False)) & is_strict_json(text)


def object_entries(text: Column | str) -> Column:
    """The top-level ``keys`` and ``values`` of a strict JSON object, the last one first; null for any other text.

    The values are for ``entry_text`` and ``entry_number``.
    """
    marked = F.regexp_replace(_c(text), F.lit(_NEXT_NUMBER), F.lit(f'$1"{_NUMBER}$2"'))
    sealed = F.concat(F.lit("["), marked, F.lit(f',{{"{_SEAL}":""}}]'))
    values = F.from_json(sealed, "array<map<string,string>>", _STRICT)
    # The function sees the parsed values under a name, so they aren't parsed for each use.
    return F.get(F.transform(F.array(values), _sealed_entries), 0)


def _sealed_entries(values: Column) -> Column:
    entries = F.get(values, 0)
    pairs = F.struct(F.reverse(F.map_keys(entries)).alias("keys"), F.reverse(F.map_values(entries)).alias("values"))
    return F.when(entries.isNotNull() & F.map_contains_key(F.get(values, 1), _SEAL), pairs)


def _entry(entries: Column, key: str) -> Column:
    """The last value of a key."""
    return F.get(entries["values"], (F.array_position(entries["keys"], key) - 1).cast("int"))


def entry_text(entries: Column | str, key: str) -> Column:
    """A string's decoded text, another value's JSON text with its numbers as written; null if missing or null."""
    value = _entry(_c(entries), key)
    unmarked = F.regexp_replace(value, F.lit(f'^{_NUMBER}|"{_NUMBER}([^"]*)"'), F.lit("$1"))
    return F.when(value.contains(_NUMBER), unmarked).otherwise(value)


def entry_number(entries: Column | str, key: str) -> Column:
    """The key's JSON number as a double; null for strings, other types or null."""
    value = _entry(_c(entries), key)
    return F.when(value.startswith(_NUMBER), F.substring(value, len(_NUMBER) + 1, 1 << 30).try_cast("double"))


def nan_as_null(text: Column | str) -> Column:
    """JSON text with null for each bare NaN; within strings, NaN stays text.

    Once escaped backslashes and quotes are out of the way, every second piece
    between quotes lies outside strings.
    """
    t = _c(text)
    backslash, quote = F.lit("\u0001"), F.lit("\u0002")  # JSON allows neither character unescaped
    marked = F.replace(F.replace(t, F.lit("\\\\"), backslash), F.lit('\\"'), quote)
    pieces = F.transform(
        F.split(marked, '"'),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit("NaN"), F.lit("null"))).otherwise(piece),
    )
    mended = F.replace(F.replace(F.array_join(pieces, '"'), quote, F.lit('\\"')), backslash, F.lit("\\\\"))
    return F.when(t.contains("NaN") & ~t.contains(backslash) & ~t.contains(quote), mended).otherwise(t)


def json_kind(text: Column | str) -> Column:
    """Classify text as 'empty', 'invalid_json', 'not_object' or 'object'."""
    t = _c(text)
    return (
        F.when(t.isNull(), F.lit(None))
        .when(F.length(t) == 0, F.lit("empty"))
        .when(~is_strict_json(t), F.lit("invalid_json"))
        .when(~t.rlike(_OBJECT_START), F.lit("not_object"))
        .otherwise(F.lit("object"))
    )


def _with_entries(df: DataFrame, text: str) -> DataFrame:
    """Add the entries of a JSON object column as ``__entries``.

    They come out of a generator: Spark moves no filter below one, so filters on
    the fields read the parsed entries instead of parsing the text again.
    """
    return df.select("*", F.explode_outer(F.array(object_entries(text))).alias("__entries"))


def with_json_fields(df: DataFrame, text: str, fields: dict[str, str], valid: str | None = None) -> DataFrame:
    """Add top-level keys of a JSON object text column as string columns.

    ``fields`` maps each JSON key, matched exactly, to its output column. A
    string value gives its decoded text, any other value its JSON text, and a
    missing key or JSON null gives null. Text that is not a strict JSON object
    gives null in every field. ``valid`` names an optional boolean column to add.
    """
    out = [F.col(c) for c in df.columns] + [entry_text("__entries", key).alias(name) for key, name in fields.items()]
    if valid:
        out.append(F.col("__entries").isNotNull().alias(valid))
    return _with_entries(df, text).select(*out)


def record_to_json(fields: list[str] | None = None, headers: dict[str, str] | None = None) -> Column:
    """Encode record fields as one JSON object keyed by CSV header.

    Every key is written; a null field becomes JSON null, never a bare NaN.
    """
    fields = fields or schemas.RECORD_FIELDS
    headers = headers or schemas.CSV_HEADERS
    return F.to_json(
        F.struct(*[F.col(f).alias(headers.get(f, f)) for f in fields]),
        {"ignoreNullFields": "false"},
    )


def message_envelope(text: Column | str) -> Column:
    """Wrap raw text under the single key 'message'; null stays JSON null."""
    return F.to_json(F.struct(_c(text).alias("message")), {"ignoreNullFields": "false"})


def payload_json(prefix: str = "") -> Column:
    """Encode the seven payload fields as one JSON object, nulls kept."""
    return F.to_json(
        F.struct(*[F.col(prefix + f).alias(f) for f in schemas.PAYLOAD_FIELDS]),
        {"ignoreNullFields": "false"},
    )


def with_payload_fields(df: DataFrame, text: str, valid: str | None = None) -> DataFrame:
    """Add the seven typed payload fields parsed from a JSON body column.

    The five text fields follow ``with_json_fields``; Latitude and Longitude
    are doubles when the key holds a JSON number and null otherwise, without
    affecting the other fields.
    """
    out = [F.col(c) for c in df.columns] + [entry_text("__entries", f).alias(f) for f in schemas.PAYLOAD_TEXT_FIELDS]
    if valid:
        out.append(F.col("__entries").isNotNull().alias(valid))
    out += [entry_number("__entries", k).alias(k) for k in ("Latitude", "Longitude")]
    return _with_entries(df, text).select(*out)

"""Decoding and validating transaction messages.

A message body should be one JSON object holding the 23 transaction fields.
It is parsed into ``map<string, variant>``: that keeps every key, tells
an absent key from a JSON ``null``, accepts the bare ``NaN``/``Infinity``
tokens some producers write, and keeps each value's JSON type so that a
string cannot pass for a number.  A second reading keeps the digits of long
numbers in text fields.  Everything stays in JVM expressions, so
the same columns serve a batch read of the topic and a streaming one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import (
    BOOLEAN_FEATURES,
    FEATURES,
    KEY,
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELDS,
)

PARSED = "_parsed"
#: The transaction fields of a parsed message as they were written; strings without quotes and escapes.
TOKENS = "_tokens"

# Reject reasons, in the order the checks run; the first failure wins.
MALFORMED_JSON = "malformed_json"
MISSING_ID = "missing_id"
MISSING_FEATURE = "missing_feature"
UNEXPECTED_FEATURE = "unexpected_feature"
NON_FINITE = "non_finite"
TYPE_MISMATCH = "type_mismatch"
#: Messages rejected for these can be applied once the features at fault are blanked.
REPAIRABLE = [MISSING_FEATURE, UNEXPECTED_FEATURE, NON_FINITE, TYPE_MISMATCH]
REJECT_REASONS = [MALFORMED_JSON, MISSING_ID, MISSING_FEATURE, UNEXPECTED_FEATURE, NON_FINITE, TYPE_MISMATCH]

_INTEGRAL_FEATURES = ["distance_from_home", "transaction_hour"]
_INT_MAX = 2_147_483_647
_BODY_END = "end_of_message_body"


def _readings(value: Column) -> Column:
    """Both readings of a body, as an array of one struct; NULLs unless it is exactly one JSON object.

    The parser stops at the end of the first value and ignores what follows.
    So the body is read in two places: as a field of an object whose last field
    must be reached, and as the first of two elements of an array.  Text after
    the object that fits into one of them breaks the other.
    """
    wrapped = F.concat(F.lit('{"body":'), value, F.lit(f',"{_BODY_END}":1}}'))
    options = {"allowSingleQuotes": "false"}
    typed = F.from_json(wrapped, f"body map<string,variant>, {_BODY_END} int", options)
    fields = ", ".join(f"`{name}`: string" for name, _ in TRANSACTION_FIELDS)
    written = F.from_json(F.concat(F.lit("["), value, F.lit(",{}]")), f"array<struct<{fields}>>", options)

    def checked(both: Column) -> Column:
        whole = (both["typed"][_BODY_END] == 1) & (F.size(both["written"]) == 2)
        return F.struct(F.when(whole, both["typed"]["body"]).alias(PARSED), F.when(whole, both["written"][0]).alias(TOKENS))

    # A function of the two readings, so that each is made once.
    return F.transform(F.array(F.struct(typed.alias("typed"), written.alias("written"))), checked)


def parse_body(value: Column) -> Column:
    """Parse a message body into ``map<string, variant>``; NULL unless it is exactly one JSON object."""
    return _readings(value)[0][PARSED]


def _value(parsed: Column, key: str) -> Column:
    return parsed.getItem(key)


def _json_type(parsed: Column, key: str) -> Column:
    """JSON type of a key's value: VOID, STRING, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, ..."""
    return F.schema_of_variant(_value(parsed, key))


def _is_number_type(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _as_double(parsed: Column, key: str) -> Column:
    return F.try_variant_get(_value(parsed, key), "$", "double")


def json_types(parsed: Column) -> Column:
    """The JSON types of the id and the features of a parsed message; NULL for a key it doesn't have."""
    return F.struct(*[_json_type(parsed, key).alias(key) for key in [KEY, *FEATURES]])


def _is_non_finite(parsed: Column, key: str, t: Column) -> Column:
    """True when a feature, whose JSON type is ``t``, is NaN or infinite."""
    d = _as_double(parsed, key)
    return (t.isin("DOUBLE", "FLOAT")) & (F.isnan(d) | (F.abs(d) == F.lit(float("inf"))))


def _is_integral(d: Column) -> Column:
    return (d == F.floor(d)) & (F.abs(d) <= F.lit(_INT_MAX))


def _type_ok(parsed: Column, key: str, t: Column) -> Column:
    """True when ``t``, the JSON type of a feature's value, is acceptable (JSON null always is)."""
    if key == "amount":
        ok = _is_number_type(t)
    elif key in _INTEGRAL_FEATURES:
        ok = _is_number_type(t) & _is_integral(_as_double(parsed, key))
    elif key in BOOLEAN_FEATURES:
        ok = t == "BOOLEAN"
    else:
        ok = t == "STRING"
    return (t == "VOID") | F.coalesce(ok, F.lit(False))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def reject_reason(parsed: Column, types: Column) -> Column:
    """The first failed check for a parsed message with these ``json_types``, or NULL when it is valid.

    The checks are, in order: not one JSON object; ``transaction_id`` absent,
    null or NaN; a feature key absent; a key outside the 23 transaction
    fields; a feature that is NaN or infinite; a feature of the wrong JSON
    type.  JSON ``null`` is accepted in every field except the id.
    """
    id_type = types[KEY]
    missing_id = (
        id_type.isNull()
        | (id_type == "VOID")
        | (id_type.isin("DOUBLE", "FLOAT") & F.isnan(_as_double(parsed, KEY)))
    )
    missing_feature = _any([types[f].isNull() for f in FEATURES])
    unexpected = F.exists(F.map_keys(parsed), lambda key: ~key.isin(TRANSACTION_COLUMNS))
    non_finite = _any([_is_non_finite(parsed, f, types[f]) for f in FEATURES])
    mismatch = _any([~_type_ok(parsed, f, types[f]) for f in FEATURES])
    return (
        F.when(parsed.isNull(), F.lit(MALFORMED_JSON))
        .when(missing_id, F.lit(MISSING_ID))
        .when(missing_feature, F.lit(MISSING_FEATURE))
        .when(unexpected, F.lit(UNEXPECTED_FEATURE))
        .when(non_finite, F.lit(NON_FINITE))
        .when(mismatch, F.lit(TYPE_MISMATCH))
    )


def _decode_field(name: str, type_name: str) -> Column:
    """A field from the text it was written as, which is faster to reach than its parsed value.

    Text fields keep a number's digits, however many.  Bare NaN and Infinity
    come with quotes, so that only a look at the parsed value tells them from such text.
    """
    token = F.col(TOKENS)[name]
    if type_name == "string":
        bare = token.isin('"NaN"', '"Infinity"', '"-Infinity"')
        return F.when(~bare | (_json_type(F.col(PARSED), name) == "STRING"), token)
    if type_name == "int":
        number = token.try_cast("double")
        return F.when(_is_integral(number), number.cast("int"))
    return token.try_cast(type_name)


def decoded_fields() -> list[Column]:
    """The 23 typed transaction fields of a classified (valid) message, bound by name."""
    return [_decode_field(name, t).alias(name) for name, t in TRANSACTION_FIELDS]


def with_parsed(messages: DataFrame) -> DataFrame:
    """Add the parsed body as helper columns."""
    return messages.select("*", F.inline(_readings(F.col("value"))))


def classify(messages: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to topic-shaped rows (NULL for valid messages).

    Parsed bodies, their values' types and reasons come out of generators, below
    which Spark moves no filter.  Otherwise a filter on the reason would hold copies
    of the whole validation, and of the parser, and run each of them; and each
    check would find the types again.
    """
    typed = with_parsed(messages).select("*", F.inline(F.array(F.struct(json_types(F.col(PARSED)).alias("_types")))))
    reasoned = typed.withColumn("_reason", reject_reason(F.col(PARSED), F.col("_types")))
    return reasoned.select("*", F.inline(F.array(F.struct(F.col("_reason").alias("reject_reason"))))).drop("_reason", "_types")


def decode_valid(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid messages of a classified frame, with their topic position."""
    valid = classified.where(F.col("reject_reason").isNull())
    return valid.select("partition", "offset", F.col("timestamp").alias("message_time"), *decoded_fields())


def _repaired_field(name: str, type_name: str) -> Column:
    value = _decode_field(name, type_name)
    if name not in FEATURES:
        return value
    parsed, t = F.col(PARSED), _json_type(F.col(PARSED), name)
    return F.when(_type_ok(parsed, name, t) & ~F.coalesce(_is_non_finite(parsed, name, t), F.lit(False)), value)


def decode_repaired(classified: DataFrame) -> DataFrame:
    """Typed rows of the repairable rejects of a classified frame, with their topic position and ``text``.

    A feature that is absent, non-finite or of the wrong type becomes NULL, and keys
    that aren't transaction fields are dropped; only a ``text`` that is a string is kept.
    """
    rejected = classified.where(F.col("reject_reason").isin(REPAIRABLE))
    note = F.when(_json_type(F.col(PARSED), "text") == "STRING", F.try_variant_get(_value(F.col(PARSED), "text"), "$", "string"))
    fields = [_repaired_field(name, t).alias(name) for name, t in TRANSACTION_FIELDS]
    return rejected.select("partition", "offset", F.col("timestamp").alias("message_time"), *fields, note.alias("text"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): a redelivered message is kept once.

    Rows that share a position are copies, so which copy survives is
    immaterial; the deduplication aggregates map-side before shuffling.
    """
    return messages.dropDuplicates(["partition", "offset"])


__all__ = [
    "REJECT_REASONS",
    "REPAIRABLE",
    "classify",
    "decode_repaired",
    "decode_valid",
    "decoded_fields",
    "distinct_messages",
    "json_types",
    "parse_body",
    "reject_reason",
    "with_parsed",
]

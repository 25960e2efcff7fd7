"""Reading the ``text`` member of a message value, and saying why a value has none."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_string(value: Column) -> Column:
    """The log value read as UTF-8."""
    return value.cast("string")


def message_text(value_str: Column) -> Column:
    """Text of the first ``text`` member of the leading JSON object.

    Strings come back with escapes resolved; numbers, booleans, objects and arrays
    come back as compact JSON. Null for malformed JSON, non-objects, a missing
    member or JSON null. Content after the object's closing brace is ignored.
    """
    members = F.from_json(value_str, "map<string,string>")
    at = F.array_position(F.map_keys(members), "text").cast("int") - 1
    # The path takes the first member that is not null. Only a value that holds a null can differ from the rule.
    null_first = value_str.contains("null") & F.get(F.map_values(members), at).isNull()
    return F.when(~null_first, F.get_json_object(value_str, "$.text"))


def decode_failure_reason(value_str: Column) -> Column:
    """Why a value yields no text: null_value, invalid_json, not_object, no_text, null_text."""
    keys = F.json_object_keys(value_str)
    root = F.get_json_object(value_str, "$")
    return (F.when(value_str.isNull(), F.lit("null_value"))
             .when(root.isNull(), F.lit("invalid_json"))
             .when(keys.isNull(), F.lit("not_object"))
             .when(~F.array_contains(keys, "text"), F.lit("no_text"))
             .when(message_text(value_str).isNull(), F.lit("null_text")))


def encode_text(text: Column) -> Column:
    """UTF-8 bytes of ``{"text": <text>}``."""
    return F.encode(F.to_json(F.struct(text.alias("text"))), "UTF-8")

"""Strict JSON parsing on top of ``from_json``: standard syntax, plus NaN, Infinity and -Infinity.

Object members are parsed as variants, which preserve their JSON type: ``"7"`` differs from ``7``,
and a null value differs from a missing key. On its own, ``from_json`` ignores trailing content
after the first value. Each document is therefore wrapped in an array between two sentinels, and is
valid only if the parser finds exactly these three elements.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    is_variant_null,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    when,
)

# Randomly generated per process so that a document cannot spoof the sentinel.
_SENTINEL_KEY = f"guard_{secrets.token_hex(8)}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":0}}'

_MEMBERS_SCHEMA = "map<string,variant>"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "unparsed",
}
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*+\{"
_STRING_LITERAL = r'"(?:[^"\\]++|\\(?s:.))*+"?'
# Maps non-numeric variant types to JSON types.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def allow_repeated_keys(spark: SparkSession) -> None:
    """Configure the session to allow duplicate keys in nested variant objects, as JSON does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column, keys: Iterable[str] | None = None) -> Column:
    """Parse a document. Evaluate this once, then read it with ``document_type`` and ``members``.

    The whole document is always validated. If ``keys`` is given, only those members are kept.
    """
    object_schema = _MEMBERS_SCHEMA
    if keys is not None:
        object_schema = (
            f"struct<{','.join(f'{key}:variant' for key in (*keys, _SENTINEL_KEY))}>"
        )
    as_object = concat(
        lit(f'{{"objects":[{_SENTINEL_JSON},'), text, lit(f",{_SENTINEL_JSON}]}}")
    )
    as_other = concat(
        lit(f'{{"others":[{_SENTINEL_JSON},{{"value":'),
        text,
        lit(f"}},{_SENTINEL_JSON}]}}"),
    )
    starts_object = text.startswith("{") | text.rlike(_OBJECT_START_PATTERN)
    wrapped = when(starts_object, as_object).otherwise(as_other)
    is_candidate = is_valid_utf8(text) & ~_has_unsupported_infinity(text)
    schema = f"objects array<{object_schema}>, others array<{_MEMBERS_SCHEMA}>, unparsed string"
    return from_json(when(is_candidate, wrapped), schema, _OPTIONS)


def _has_unsupported_infinity(text: Column) -> Column:
    """Detect unsupported spellings of infinity that Spark's parser would otherwise accept."""
    outside_strings = regexp_replace(text, _STRING_LITERAL, "")
    return (text.contains("+I") | text.contains("-INF")) & outside_strings.rlike(
        r"\+I|-INF"
    )


def document_type(parsed: Column) -> Column:
    """Return a parsed document's JSON type, or null unless it is exactly one UTF-8 JSON value."""

    def is_well_formed(elements: Column) -> Column:
        has_start, has_end = (
            get(elements, index)[_SENTINEL_KEY].isNotNull() for index in (0, 2)
        )
        return parsed.unparsed.isNull() & has_start & has_end

    non_object = get(parsed.others, 1)
    return when(is_well_formed(parsed.objects), "object").when(
        is_well_formed(parsed.others) & (size(non_object) == 1),
        type_of(non_object["value"]),
    )


def members(parsed: Column) -> Column:
    """Return a parsed object's members. ``members[key]`` is a variant, or null if missing."""
    return get(parsed.objects, 1)


def deduplicate_keys(member_map: Column) -> Column:
    """Deduplicate a map of all of an object's members, keeping the last value for each key."""
    keys = map_keys(member_map)
    last_entries = F.filter(
        map_entries(member_map),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry.key
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(member_map)


def type_of(value: Column) -> Column:
    """Return a value's JSON type: object, array, string, number, boolean or null."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return coalesce(type_map[variant_type], lit("number"))


def _cast_if_type(sql_type: str, value: Column) -> Column:
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _cast_if_type("STRING", value)


def as_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit integer literal, otherwise null (even for ``7.0``)."""
    return _cast_if_type("BIGINT", value)


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _cast_if_type("BOOLEAN", value)


def as_number(value: Column) -> Column:
    """Return a finite JSON number as a double, or null for anything else, including quoted numbers.

    ``to_json`` quotes strings and non-finite numbers, so the cast succeeds only for finite numbers.
    """
    return when(~is_variant_null(value), to_json(value).try_cast("double"))


def _key_pattern(key: str) -> str:
    """Build a regex for a plain key and its colon, allowing any character to be Unicode-escaped."""
    char_patterns = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    return rf'"{char_patterns}"\s*+:\s*+'


def replace_members(text: Column, **replacements: Column) -> Column:
    """Replace the scalar values of the given top-level keys in a valid object with new JSON text.

    All other characters are preserved. The object is tokenised into brackets, matching members,
    and the text between them; the nesting depth identifies the top-level members.
    """
    keys_pattern = "|".join(map(_key_pattern, replacements))
    member_pattern = rf'(?:{keys_pattern})(?:{_STRING_LITERAL}|[^\s,"{{}}\[\]]++)'
    other_pattern = rf'(?:[^"{{}}\[\]]++|(?!{member_pattern}){_STRING_LITERAL})++'
    tokens = regexp_extract_all(
        text, lit(rf"{member_pattern}|[{{}}\[\]]|{other_pattern}"), 0
    )

    def append_token(acc: Column, token: Column) -> Column:
        output = token
        for key, value in replacements.items():
            is_member = (acc["depth"] == 1) & token.rlike(rf"\A{_key_pattern(key)}\S")
            output = when(is_member, concat(lit(f'"{key}": '), value)).otherwise(output)
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        return struct(depth.alias("depth"), concat(acc["text"], output).alias("text"))

    initial = struct(lit(0).alias("depth"), lit("").alias("text"))
    return aggregate(tokens, initial, append_token)["text"]

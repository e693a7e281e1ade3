"""Strict JSON parsing for payloads whose arrays and objects contain mixed types.

`from_json` alone is too permissive: it ignores trailing content after the first value, and it
strips quotes when reading values as strings, making the string "{}" indistinguishable from an object.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    json_object_keys,
    lit,
    map_entries,
    map_values,
    replace,
    size,
    sort_array,
    startswith,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_STRING_ARRAY_TYPE = "array<string>"
_STRING_MAP_TYPE = "map<string,string>"


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse `text` with `schema`, returning null unless the entire string is a single matching JSON value.

    The text is wrapped as the first field of an object, followed by its checksum. If the text closes the
    object early, the checksum is missing. If it injects extra fields, the object has more than two keys.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit('{"value":'), text, lit(',"seal":'), checksum.cast("string"), lit("}")
    )
    parsed = from_json(
        wrapped, f"value {schema}, seal long, broken string", _STRICT_JSON_OPTIONS
    )
    is_valid = (
        (parsed["seal"] == checksum)
        & parsed["broken"].isNull()
        & (size(json_object_keys(wrapped)) == 2)
    )
    return when(is_valid, parsed["value"])


def parse_json_once(text: Column | str, schema: str) -> Column:
    """Wrap `from_json` in a single-row generator so Spark does not inline the parse into every downstream filter."""
    return explode(array(from_json(text, schema)))


def elements(json_array: Column) -> Column:
    """Return the elements of a JSON array, each as JSON text."""
    values = from_json(json_array, _STRING_ARRAY_TYPE)
    is_lossless = concat(lit("["), array_join(values, ","), lit("]")) == json_array
    marked = from_json(_mark_strings(json_array), _STRING_ARRAY_TYPE)
    return when(is_lossless, values).otherwise(
        zip_with(values, marked, _to_json_literal)
    )


def members(json_object: Column) -> Column:
    """Return the `(key, value)` entries of a JSON object in document order, each value as JSON text.

    For duplicate keys, the last occurrence is kept.
    """
    entries = zip_with(
        map_entries(from_json(json_object, _STRING_MAP_TYPE)),
        map_values(from_json(_mark_strings(json_object), _STRING_MAP_TYPE)),
        lambda entry, marked: struct(
            entry["key"].alias("key"),
            _to_json_literal(entry["value"], marked).alias("value"),
        ),
    )
    # Wrap the entries in a single-element array so they are evaluated once, however often they are referenced.
    return transform(array(entries), _deduplicate_keys)[0]


def is_object(json_text: Column | str) -> Column:
    """Check whether a value returned by `elements` or `members` is a JSON object."""
    return startswith(json_text, lit("{"))


def unquote(json_text: Column) -> Column:
    """Decode a JSON string returned by `elements` or `members`, returning null for any other type."""
    return when(json_text.startswith('"'), get_json_object(json_text, "$"))


def _mark_strings(json_text: Column) -> Column:
    """Insert a space after every quote. The JSON stays valid, and only string values start with a space once parsed."""
    return replace(json_text, lit('"'), lit('" '))


def _to_json_literal(value: Column, marked: Column) -> Column:
    quoted = to_json(value.cast("variant"))
    return (
        when(value.isNull(), "null")
        .when(marked.startswith(" "), quoted)
        .otherwise(value)
    )


def _deduplicate_keys(written: Column) -> Column:
    """Keep the last entry for each key. Sorting makes duplicates adjacent, avoiding quadratic time on large objects."""
    keys = written["key"]
    sorted_keys = sort_array(
        transform(
            keys, lambda key, index: struct(key.alias("key"), index.alias("place"))
        )
    )

    def index_if_last(entry: Column, next_entry: Column) -> Column:
        return when(~entry["key"].eqNullSafe(next_entry["key"]), entry["place"])

    indices = sort_array(
        array_compact(
            zip_with(sorted_keys, F.slice(sorted_keys, 2, size(keys)), index_if_last)
        )
    )
    deduplicated = transform(indices, lambda index: get(written, index))
    return when(size(array_distinct(keys)) == size(keys), written).otherwise(
        deduplicated
    )

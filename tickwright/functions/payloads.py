"""Strict parsing and lossless serialization of JSON payloads, entirely inside the JVM.

Spark's JSON parser stops after the first value and ignores what follows, so a payload with
trailing garbage would pass as valid. Each payload is therefore parsed as the first element of an
array whose second element is an end marker: the marker is reached only if the payload was
exactly one complete value. The marker is a hash of the payload, so no payload can forge it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from tickwright.functions import ColumnOrName, as_column

# Without these, Spark omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_STRING_ARRAY_TYPE = ArrayType(StringType())
_STRING_MAP_TYPE = MapType(StringType(), StringType())

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete, standard JSON value. Returns false for null."""

    def reaches_end_marker(payload: Column, marker: Column) -> Column:
        wrapped = F.concat(F.lit("["), payload, F.lit(',"'), marker, F.lit('"]'))
        return F.slice(
            F.from_json(wrapped, _STRING_ARRAY_TYPE, _STRICT_JSON_OPTIONS), 2, 2
        ).eqNullSafe(F.array(marker))

    return _with_marker(text, reaches_end_marker)


def is_json_array(text: ColumnOrName) -> Column:
    """Check whether the text is one complete, possibly empty, JSON array. Returns false for null."""
    return _starts_with_bracket(text, "[") & is_json(text)


def parse_records(text: ColumnOrName, record_schema: StructType | MapType) -> Column:
    """Parse a JSON array of objects and nulls, or a single object, into an array of records.

    Returns null for any other input. Keys must match exactly. A missing or mistyped field becomes
    null without affecting the rest of the record; a string field receives the JSON text of any
    non-string value.
    """
    marker_field = (
        record_schema.names[0] if isinstance(record_schema, StructType) else "marker"
    )

    def parse(payload: Column, marker: Column) -> Column:
        is_object = _starts_with_bracket(payload, "{")
        array_text = F.when(
            is_object, F.concat(F.lit("["), payload, F.lit("]"))
        ).otherwise(payload)
        wrapped = F.concat(
            F.lit("["),
            array_text,
            F.lit(f',[{{"{marker_field}":"'),
            marker,
            F.lit('"}]]'),
        )

        def unwrap(parsed: Column) -> Column:
            records = F.get(parsed, 0)
            parsed_marker = F.get(F.get(parsed, 1), 0)[marker_field]
            is_complete = parsed_marker.cast("string") == marker
            return F.when(is_complete & (~is_object | (F.size(records) == 1)), records)

        return evaluate_once(
            F.from_json(
                wrapped, ArrayType(ArrayType(record_schema)), _STRICT_JSON_OPTIONS
            ),
            unwrap,
        )

    return _with_marker(text, parse)


def parse_array_elements(text: ColumnOrName, record_schema: StructType) -> Column:
    """Parse each element of a JSON array into a record, or null if it isn't an object.

    Returns null if the text is not a complete array.
    """
    parsed_per_element = F.transform(
        _extract_elements_as_json(text),
        lambda element: F.when(
            element.startswith("{"),
            F.from_json(element, record_schema, _STRICT_JSON_OPTIONS),
        ),
    )
    elements = F.coalesce(
        parse_records(text, record_schema), F.when(is_json(text), parsed_per_element)
    )
    return F.when(_starts_with_bracket(text, "["), elements)


def infer_record_fields(text: ColumnOrName) -> Column:
    """Infer the `name` and `kind` of each top-level field in each record that `parse_records` would return.

    `kind` is the data type: string, bigint, double, boolean, array or struct, or null for JSON null.
    If a record has duplicate keys, the last value is used.
    """

    def infer_fields(record: Column, blanked_record: Column) -> Column:
        fields = F.zip_with(
            F.map_keys(record),
            F.map_values(blanked_record),
            lambda name, blanked_value: F.struct(
                name.alias("name"), _kind(blanked_value).alias("kind")
            ),
        )
        return evaluate_once(
            F.reverse(F.map_keys(record)),
            lambda names: F.filter(
                F.reverse(fields),
                lambda field, i: F.array_position(names, field["name"]) == i + 1,
            ),
        )

    record_fields = F.zip_with(
        parse_records(text, _STRING_MAP_TYPE),
        parse_records(_blank_strings(text), _STRING_MAP_TYPE),
        infer_fields,
    )
    return F.flatten(F.array_compact(record_fields))


def rewrite_field(
    array_text: ColumnOrName, field: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Rewrite one string field in each object of a valid JSON array and return the array as JSON text.

    Other fields, nested objects and non-object elements keep their values, and numbers keep their
    exact formatting. The field is not added to objects that lack it.
    """

    def rewrite_variants(record: Column) -> Column:
        return F.transform_values(
            record,
            lambda key, value: F.when(
                key == field,
                rewrite(value.cast("string")).cast("string").cast(VariantType()),
            ).otherwise(value),
        )

    def rewrite_text(element: Column) -> Column:
        fields = F.from_json(element, _STRING_MAP_TYPE)
        values = _extract_members_as_json(
            element, lambda text: F.map_values(F.from_json(text, _STRING_MAP_TYPE))
        )
        new_value = _as_json(
            rewrite(F.from_json(element, StructType().add(field, "string"))[field])
        )
        members = F.zip_with(
            F.map_keys(fields),
            values,
            lambda key, value: F.concat_ws(
                ":", _as_json(key), F.when(key == field, new_value).otherwise(value)
            ),
        )
        return F.when(
            element.startswith("{"), F.format_string("{%s}", F.array_join(members, ","))
        ).otherwise(element)

    def rewrite_array(text: Column) -> Column:
        # Fast path: parse an array of ordinary records as variants in one pass. Otherwise, rewrite each element as text.
        records = F.from_json(
            text, ArrayType(MapType(StringType(), VariantType())), _STRICT_JSON_OPTIONS
        )
        elements = F.array_join(
            F.transform(_extract_elements_as_json(text), rewrite_text), ","
        )
        return F.coalesce(
            F.to_json(F.transform(records, rewrite_variants)),
            F.concat(F.lit("["), elements, F.lit("]")),
        )

    def rewrite_preserving_numbers(text: Column, marker: Column) -> Column:
        # The parser would round or reformat numbers, so temporarily encode them as marker-prefixed strings.
        next_number_pattern = F.lit(
            rf'\G((?:{_JSON_STRING_PATTERN}|[^"\d-])*+)({_JSON_NUMBER_PATTERN})'
        )
        marked_text = F.regexp_replace(
            text, next_number_pattern, F.concat(F.lit('$1"'), marker, F.lit('$2"'))
        )
        marked_number_pattern = F.concat(F.lit('"'), marker, F.lit('([^"]*)"'))
        return F.regexp_replace(
            evaluate_once(marked_text, rewrite_array),
            marked_number_pattern,
            F.lit("$1"),
        )

    return _with_marker(array_text, rewrite_preserving_numbers)


def quote_numbers(text: ColumnOrName, fields: Iterable[str]) -> Column:
    """Quote the unquoted numbers in the given fields to preserve their original formatting.

    Spark would otherwise reformat them when parsing into a string field: 29696400.0 becomes 2.96964E7.
    """
    field_pattern = "|".join(rf"\Q{field}\E" for field in fields)
    return F.regexp_replace(
        text, rf'("(?:{field_pattern})"\s*:\s*)({_JSON_NUMBER_PATTERN})', '$1"$2"'
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression so that `func` can reference it repeatedly without re-evaluating it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _with_marker(
    text: ColumnOrName, func: Callable[[Column, Column], Column]
) -> Column:
    """Call `func` with the text and a marker that the text can't contain, evaluating each once."""
    return evaluate_once(
        as_column(text),
        lambda bound: evaluate_once(F.md5(bound), lambda marker: func(bound, marker)),
    )


def _starts_with_bracket(text: ColumnOrName, bracket: str) -> Column:
    return as_column(text).rlike(rf"\A[ \t\r\n]*+\{bracket}")


def _blank_strings(text: ColumnOrName) -> Column:
    """Replace every JSON string with "", so strings can be distinguished from other types when parsed as text."""
    return F.regexp_replace(text, _JSON_STRING_PATTERN, '""')


def _kind(blanked_value: Column) -> Column:
    return (
        F.when(blanked_value == "", "string")
        .when(blanked_value.startswith("{"), "struct")
        .when(blanked_value.startswith("["), "array")
        .when(blanked_value.isin("true", "false"), "boolean")
        .when(blanked_value.try_cast("bigint").isNotNull(), "bigint")
        .when(blanked_value.isNotNull(), "double")
    )


def _extract_elements_as_json(array_text: ColumnOrName) -> Column:
    return _extract_members_as_json(
        as_column(array_text), lambda text: F.from_json(text, _STRING_ARRAY_TYPE)
    )


def _extract_members_as_json(
    text: Column, parse_members: Callable[[Column], Column]
) -> Column:
    """Return each member of an array or object as JSON text, re-quoting the strings that parsing unquotes."""
    return F.zip_with(
        parse_members(text),
        parse_members(_blank_strings(text)),
        lambda member, blanked_value: F.when(blanked_value != "", member).otherwise(
            _as_json(member)
        ),
    )


def _as_json(value: Column) -> Column:
    return F.btrim(F.to_json(F.array(value)), F.lit("[]"))

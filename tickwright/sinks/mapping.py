"""Search index mappings: deriving them from a schema and making documents conform to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tickwright.functions.clock import format_to_second

FieldMapping = dict[str, dict]

DAY = {"type": "date", "format": "yyyy-MM-dd"}
SECOND = {"type": "date", "format": "yyyy-MM-dd HH:mm:ss"}

# An index refuses NaN and Infinity; this type keeps them in the document without indexing them.
ANY_DOUBLE = {"type": "double", "ignore_malformed": True}

_PLAIN_TYPES = {
    "keyword": StringType(),
    "long": LongType(),
    "integer": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}

_DATE_WRITERS: dict[str, Callable[[Column], Column]] = {
    DAY["format"]: lambda value: value.try_cast("date").cast("string"),
    SECOND["format"]: lambda value: format_to_second(value.try_cast("timestamp_ntz")),
}


def mapping_for(schema: StructType) -> FieldMapping:
    """The mapping that stores each column under its own name and type."""
    return {field.name: _field_mapping(field) for field in schema}


def schema_for(mapping: FieldMapping) -> StructType:
    """The layout of documents as an index returns them, dates as text. Raises for an unknown type."""
    return StructType(
        [
            StructField(name, _stored_type(name, field))
            for name, field in mapping.items()
        ]
    )


def conforming_document(schema: StructType, mapping: FieldMapping) -> Column:
    """A struct of the mapped fields in their mapped types. A value that doesn't fit fails the write."""
    absent = [name for name in mapping if name not in schema.names]
    if absent:
        raise ValueError(f"the rows lack the mapped fields {absent}")
    return F.struct(
        *(_conform(schema[name], field).alias(name) for name, field in mapping.items())
    )


def _field_mapping(field: StructField) -> dict:
    data_type = field.dataType
    if isinstance(data_type, DoubleType):
        return ANY_DOUBLE
    if isinstance(data_type, DateType):
        return DAY
    if isinstance(data_type, TimestampNTZType):
        return SECOND
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return {"type": "nested", "properties": mapping_for(data_type.elementType)}
    for name, plain_type in _PLAIN_TYPES.items():
        if data_type == plain_type:
            return {"type": name}
    raise ValueError(
        f"column {field.name!r} has no index type for {data_type.simpleString()}"
    )


def _stored_type(name: str, field: dict) -> DataType:
    kind = field.get("type")
    if kind in _PLAIN_TYPES:
        return _PLAIN_TYPES[kind]
    if kind == "date" and field.get("format") in _DATE_WRITERS:
        return StringType()
    if kind == "nested":
        return ArrayType(schema_for(field["properties"]))
    raise ValueError(f"field {name!r} has the unsupported mapping {field}")


def _conform(column: StructField, field: dict) -> Column:
    value = F.col(f"`{column.name}`")
    stored_type = _stored_type(column.name, field)
    if field["type"] == "date":
        converted = _DATE_WRITERS[field["format"]](value)
    elif column.dataType == stored_type:
        return value
    else:
        converted = value.try_cast(stored_type)
    complaint = F.concat(
        F.lit(f"field {column.name} is not a {field['type']}: "), value.cast("string")
    )
    return F.when(value.isNotNull(), F.coalesce(converted, F.raise_error(complaint)))

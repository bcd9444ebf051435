"""Strict parsing of JSON string columns.

Parsing has two steps so that one invalid field does not invalidate the whole record: :func:`with_parsed_json`
validates the syntax and extracts the declared fields as raw values, then :func:`json_field` casts each one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from tradebook.functions.parsing import parse_text
from tradebook.sources.schemas import DOUBLE, LONG, TEXT, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Variant types accepted for each numeric target type.
_NUMERIC_TYPE_PATTERNS = {LONG: "^BIGINT", DOUBLE: "^(BIGINT|DECIMAL|DOUBLE)"}


def with_parsed_json(rows: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Add a ``document`` struct of the raw ``schema`` fields, or null unless ``text`` is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array between two sentinels containing its hash, and must parse as the only element between them.
    """
    text_hash = xxhash64(text).cast("string")
    sentinel = concat(lit('{"_seal":"'), text_hash, lit('"}'))
    envelope = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    envelope_schema = record(
        items=ArrayType(record(_to_raw_type(schema), _seal=TEXT)), fault=TEXT
    )

    leading, document, trailing = (
        get("envelope.items", position) for position in range(3)
    )
    is_valid = (
        col("envelope.fault").isNull()
        & (leading["_seal"] == text_hash)
        & (trailing["_seal"] == text_hash)
    )
    parsed = evaluate_once(
        rows, envelope=from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn("document", when(is_valid, document)).drop("envelope")


def json_field(path: str, data_type: DataType) -> Column:
    """Cast a ``document`` field to ``data_type``, returning null if it is missing or invalid.

    Numeric fields must be JSON numbers, and integers must fit in 64 bits.
    """
    raw_value = col(f"document.{path}")
    if data_type not in _NUMERIC_TYPE_PATTERNS:
        return parse_text(raw_value, data_type)
    return when(
        schema_of_variant(raw_value).rlike(_NUMERIC_TYPE_PATTERNS[data_type]),
        raw_value.try_cast(data_type),
    )


def has_json_field(path: str) -> Column:
    """Return whether ``document`` has a non-null value at ``path``."""
    return col(f"document.{path}").try_cast(TEXT).isNotNull()


def with_json_fields(rows: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Add ``document`` and a typed column for each field in ``schema``."""
    fields = {field.name: json_field(field.name, field.dataType) for field in schema}
    return evaluate_once(with_parsed_json(rows, text, schema), **fields)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that filter pushdown does not re-evaluate them."""
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _to_raw_type(data_type: DataType) -> DataType:
    """Map ``data_type`` to a permissive parsing type, using variants for numbers to preserve their JSON type."""
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _to_raw_type(field.dataType) for field in data_type}
        )
    return VariantType() if data_type in _NUMERIC_TYPE_PATTERNS else TEXT

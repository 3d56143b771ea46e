"""Strict line-by-line CSV parsing, so a malformed line cannot corrupt subsequent records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cistern.functions import numbers
from cistern.functions.sharing import evaluate_once
from cistern.functions.text import blank_to_null, matches

STATUS_COLUMN = "status"
SOUND = "sound"
CORRUPT = "corrupt"
SKIPPED = "skipped"

_BYTE_ORDER_MARK = r"\x{feff}"
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_UTC_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
)
_TYPE_PATTERNS = {
    "int": numbers.INTEGER,
    "bigint": numbers.INTEGER,
    "double": numbers.DECIMAL,
    "timestamp": _UTC_TIMESTAMP_PATTERN,
}


def scan_csv(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` as CSV, adding the schema's columns and a ``status`` column.

    Empty lines and header lines are ``skipped`` wherever they appear. A line is ``corrupt`` if it
    has an unclosed quote, the wrong number of fields or a value that is invalid for its type.
    Only valid (``sound``) lines are populated. Empty fields become null; other text is unchanged.
    """
    line = F.col("line_text")
    is_header_or_empty = matches(
        line, rf"{_BYTE_ORDER_MARK}?(?:\Q{','.join(schema.names)}\E)?"
    )
    # Spark's CSV parser tolerates malformed quoting, so validate the line structure first.
    is_well_formed = matches(line, ",".join([_FIELD_PATTERN] * len(schema)))
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_struct = F.from_csv(line, string_schema.simpleString(), {"escape": '"'})
    parsed_df = lines_df.withColumn(
        "_texts", evaluate_once(F.when(is_well_formed, raw_struct))
    )

    raw_values = {name: blank_to_null(F.col("_texts")[name]) for name in schema.names}
    typed_struct = F.struct(
        *(_cast_field(raw_values[field.name], field) for field in schema)
    )
    typed_df = parsed_df.withColumn("_row", evaluate_once(typed_struct))

    is_corrupt = F.col("_texts").isNull()
    for name in schema.names:
        is_corrupt |= raw_values[name].isNotNull() & F.col("_row")[name].isNull()
    status = (
        F.when(is_header_or_empty, SKIPPED).when(is_corrupt, CORRUPT).otherwise(SOUND)
    )
    is_valid = F.col(STATUS_COLUMN) == SOUND
    return typed_df.withColumn(STATUS_COLUMN, status).select(
        *lines_df.columns,
        *(F.when(is_valid, F.col("_row")[name]).alias(name) for name in schema.names),
        STATUS_COLUMN,
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    type_name = field.dataType.simpleString()
    if type_name == "string":
        return raw_value.alias(field.name)
    if type_name not in _TYPE_PATTERNS:
        raise ValueError(
            f"Cannot read column {field.name} of type {type_name} from CSV"
        )
    return F.when(
        matches(raw_value, _TYPE_PATTERNS[type_name]), raw_value.try_cast(type_name)
    ).alias(field.name)

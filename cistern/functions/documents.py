"""Parse dynamic-schema JSON documents into fields of typed values, and serialize them back.

*Fields* are an ``array<struct<key, value>>`` in document order. Keys are case-sensitive and
values use the encoding defined in :mod:`cistern.functions.values`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cistern.functions import values

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(json: Column, schema: str, typed: bool = True) -> Column:
    """Parse strict JSON into a struct of ``content`` (typed values by default) and ``complete``.

    Use ``content`` only where ``complete`` is true, which requires :func:`is_well_formed`.
    """
    text = values.tag_scalars(json, non_finite=False) if typed else json
    parsed = F.from_json(
        _wrap_in_envelope(text),
        f"content {schema}, complete boolean",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(_parses_inside_array(json), parsed)


def is_well_formed(json: Column) -> Column:
    """Check whether the string is exactly one strict JSON value; false for null.

    ``from_json`` ignores trailing content and may return a partial result on error. To detect
    this, the input is wrapped in an envelope ending in a sentinel field that is only reached if
    parsing succeeds. It is parsed twice: as an object member and as an array element. Trailing
    content fails at least one parse, since no continuation or terminator is valid in both.
    """
    return _parses_completely(json) & _parses_inside_array(json)


def _wrap_in_envelope(json: Column) -> Column:
    return F.concat(F.lit('{"content":'), json, F.lit(',"complete":true}'))


def _parses_completely(json: Column) -> Column:
    return F.from_json(
        _wrap_in_envelope(json), "complete boolean", _STRICT_JSON_OPTIONS
    )["complete"].isNotNull()


def _parses_inside_array(json: Column) -> Column:
    return _parses_completely(F.concat(F.lit("["), json, F.lit("]")))


def fields_of(document: Column) -> Column:
    """Parse a JSON object into an array of fields."""
    return F.map_entries(
        F.from_json(values.tag_scalars(document), "map<string, string>")
    )


def field(key: Column, value: Column) -> Column:
    """Build a key-value struct."""
    return F.struct(key.alias("key"), value.alias("value"))


def map_values(fields: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the value of every field."""
    return F.transform(fields, lambda entry: field(entry["key"], func(entry["value"])))


def last_per_key(fields: Column) -> Column:
    """Deduplicate fields by key, keeping the last occurrence."""
    keys = fields["key"]

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(fields, is_last)).otherwise(fields)


def sanitize_keys(fields: Column) -> Column:
    """Replace path characters ``.`` and ``$`` in keys with ``_``; keep the last on collision."""
    renamed = F.transform(
        fields,
        lambda entry: field(F.translate(entry["key"], ".$", "__"), entry["value"]),
    )
    # Bind the renamed fields via a one-element array so that they are evaluated only once.
    deduplicated = F.transform(F.array(renamed), last_per_key)[0]
    return F.when(
        F.array_join(fields["key"], "").rlike("[.$]"), deduplicated
    ).otherwise(fields)


def to_json_object(fields: Column) -> Column:
    """Serialize fields to a JSON object; ``{}`` if there are none."""
    members = F.transform(
        fields,
        lambda entry: F.concat(
            _quote_json_string(entry["key"]),
            F.lit(":"),
            _to_json_literal(entry["value"]),
        ),
    )
    return F.concat(F.lit("{"), F.concat_ws(",", members), F.lit("}"))


def _quote_json_string(text: Column) -> Column:
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    quoted = F.concat(F.lit('"'), text, F.lit('"'))
    return F.when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(quoted)


def _to_json_literal(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(values.is_text(value), _quote_json_string(values.untag_text(value)))
        .when(values.is_number(value), values.untag_number(value))
        .otherwise(values.untag_scalars(value))
    )

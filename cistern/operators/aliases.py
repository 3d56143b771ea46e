"""Resolve field aliases in documents to a canonical set of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions import values


def extract_fields(
    docs: DataFrame, paths: Sequence[str], document_col: str = "attrs"
) -> tuple[DataFrame, dict[str, Column]]:
    """Extract the fields at ``paths``, parsing each JSON column once.

    Returns the DataFrame with the extracted columns added, and the typed value of each path.

    A path is a case-sensitive key in ``document_col``, or ``column.key`` for another column.
    ``json_tuple`` is a generator, so the optimizer cannot duplicate the parsing in downstream
    filters and join conditions.
    """
    column_names = {
        path: f"_field_{index}" for index, path in enumerate(dict.fromkeys(paths))
    }
    keys_by_column: dict[str, dict[str, str]] = {}
    for path, name in column_names.items():
        column, _, key = path.rpartition(".")
        keys_by_column.setdefault(column or document_col, {})[key] = name
    for column, keys in keys_by_column.items():
        extracted = F.json_tuple(values.tag_scalars(F.col(column)), *keys)
        docs = docs.select("*", extracted.alias(*keys.values()))
    return docs, {path: F.col(name) for path, name in column_names.items()}


def resolve_aliases(
    docs: DataFrame, aliases: Mapping[str, Sequence[str]], skip_falsy: bool = True
) -> DataFrame:
    """Add a column of typed values for each entry in ``aliases`` by coalescing its paths in order.

    Publishers fill unused aliases of a field with ``0`` or ``""``, so falsy values are skipped
    like nulls, except in the last path. With ``skip_falsy=False``, only nulls are skipped.
    """
    extracted_df, fields = extract_fields(
        docs, [path for paths in aliases.values() for path in paths]
    )

    def coalesce_paths(paths: Sequence[str]) -> Column:
        *preferred, fallback = (fields[path] for path in paths)
        if skip_falsy:
            preferred = [F.when(values.is_truthy(value), value) for value in preferred]
        return F.coalesce(*preferred, fallback)

    resolved_columns = [
        coalesce_paths(paths).alias(name) for name, paths in aliases.items()
    ]
    return extracted_df.select(*docs.columns, *resolved_columns)

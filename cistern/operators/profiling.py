"""Data profiling: field statistics for semi-structured documents, and column completeness."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cistern.functions import values
from cistern.functions.documents import fields_of
from cistern.functions.numbers import percent
from cistern.functions.text import UNKNOWN
from cistern.operators.aliases import extract_fields
from cistern.operators.ranking import top_k_rows
from cistern.operators.tally import count_rows

# A column gets the first grade whose threshold its non-null percentage exceeds.
GRADES = {"green": 80, "orange": 50}
LOWEST_GRADE = "red"

# 2**14 HyperLogLog registers give a standard error of 0.8% using 8 KB per field.
_SKETCH_BITS = 14


def preview_records(
    docs: DataFrame, doc_col: str, order_by: str, max_records: int, max_fields: int
) -> DataFrame:
    """Return ``field_no``, ``field`` and ``value`` for the first fields of the first documents."""
    fields = F.posexplode(F.slice(fields_of(F.col(doc_col)), 1, max_fields)).alias(
        "index", "entry"
    )
    return (
        docs.orderBy(order_by)
        .limit(max_records)
        .select(order_by, fields)
        .select(
            order_by,
            (F.col("index") + 1).alias("field_no"),
            F.col("entry.key").alias("field"),
            values.as_text(F.col("entry.value")).alias("value"),
        )
    )


def first_field_top_k(
    docs: DataFrame, candidates: Sequence[str], k: int, label_width: int = 30
) -> DataFrame:
    """Return the ``k`` most frequent values of the first candidate field with non-null values.

    All candidates are counted in one scan. Sorting by candidate first puts the selected field's
    values at the top; values of later candidates are then filtered out of the top ``k`` rows.
    """
    extracted, fields = extract_fields(docs, candidates)
    typed = F.col("typed")
    value_type = F.when(values.is_number(typed), "number").otherwise(
        values.type_of(typed)
    )
    counts = (
        extracted.select(
            F.posexplode(F.array(*fields.values())).alias("candidate", "typed")
        )
        .filter(typed.isNotNull())
        .groupBy("candidate", "typed")
        .agg(F.count("*").alias("documents"))
        .withColumn("value", values.as_text(typed))
        .withColumn("kind", value_type)
    )
    order_by = [F.asc("candidate"), F.desc("documents"), F.asc("value"), F.asc("kind")]
    label = F.when(
        values.is_truthy(typed), F.substring("value", 1, label_width)
    ).otherwise(UNKNOWN)
    return (
        top_k_rows(counts, order_by, k)
        .withColumn("chosen", F.min("candidate").over(Window.orderBy(*order_by)))
        .filter(F.col("candidate") == F.col("chosen"))
        .withColumns({"field": F.lit(list(fields))[F.col("candidate")], "label": label})
        .select("rank", "field", "value", "kind", "label", "documents")
    )


def field_profile(
    docs: DataFrame, sections: Mapping[str, str], origin_col: str
) -> DataFrame:
    """Return document, type and origin counts and the fill rate per ``section`` and ``field``.

    ``sections`` maps each section name to its JSON column; ``origins`` counts the distinct values
    of ``origin_col``.
    """
    exploded = reduce(
        DataFrame.unionByName,
        [
            docs.select(
                origin_col,
                F.lit(name).alias("section"),
                F.inline(fields_of(F.col(column))),
            )
            for name, column in sections.items()
        ],
    )
    value = F.col("value")
    return exploded.groupBy("section", F.col("key").alias("field")).agg(
        F.count("*").alias("documents"),
        F.count_if(value.isNull()).alias("nulls"),
        F.count_if(values.is_text(value)).alias("texts"),
        F.count_if(values.is_number(value)).alias("numbers"),
        F.count_distinct(origin_col).alias("origins"),
        percent(F.count(value), docs.agg(F.count("*")).scalar()).alias("filled_pct"),
    )


def approx_field_cardinality(docs: DataFrame, doc_col: str) -> DataFrame:
    """Return the non-null count (``filled``) and approximate ``distinct_values`` per ``field``."""
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(values.as_text(F.col("value"))), _SKETCH_BITS)
    return (
        docs.select(F.inline(fields_of(F.col(doc_col))))
        .filter(F.col("value").isNotNull())
        .groupBy(F.col("key").alias("field"))
        .agg(
            F.count("*").alias("filled"),
            F.hll_sketch_estimate(sketch).alias("distinct_values"),
        )
    )


def field_availability(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``present``, ``available_pct`` and ``grade`` for each listed ``field`` in ``df``."""
    counts = [
        F.struct(
            F.lit(name).alias("field"),
            count_rows(df, F.isnotnull(name)).alias("present"),
        )
        for name in fields
        if name in df.columns
    ]
    counts_array = F.array(*counts).cast("array<struct<field string, present bigint>>")
    present, total = F.col("present"), F.col("rows")
    grades = [
        F.when(present * 100 > total * cutoff, grade)
        for grade, cutoff in GRADES.items()
    ]
    return df.agg(count_rows(df).alias("rows"), F.inline(counts_array)).select(
        "field",
        "present",
        percent(present, total).alias("available_pct"),
        F.coalesce(*grades, F.lit(LOWEST_GRADE)).alias("grade"),
    )

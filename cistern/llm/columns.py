"""Column expressions and literals shared across operators. None uses a Python UDF."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column, pattern: str = WORD) -> Column:
    """Tokenize text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def normalize_whitespace(text: Column) -> Column:
    """Trim and collapse whitespace to single spaces, skipping the regex where possible."""
    normalized = F.coalesce(text, F.lit(""))
    for char in "\t\n\x0b\x0c\r":
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))

    def collapse_spaces(value: Column) -> Column:
        return F.when(
            value.contains("  "), F.regexp_replace(value, "  +", " ")
        ).otherwise(value)

    return let(F.trim(normalized), collapse_spaces)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def version() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish documents with duplicate or null ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def select_versioned_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, :func:`version` and ``text``."""
    return docs.select(F.col("doc_id").cast("long"), version().alias("version"), "text")


def document_order(*tiebreakers: Column) -> Column:
    """Build a sort key that orders by id (nulls last), then version, then ``tiebreakers``."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "version", *tiebreakers
    )


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Build the join condition on ``doc_id`` (null-safe) and ``version``."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (
        left["version"] == right["version"]
    )


def wrap_rows(df: DataFrame, **derived: Column) -> DataFrame:
    """Nest the input in a ``row`` struct to avoid name collisions, and add the derived columns."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in derived.items())
    )


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`wrap_rows`. Results replace input columns of the same name or are appended."""
    output_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    output_columns |= {name: column.alias(name) for name, column in results.items()}
    return df.select(*output_columns.values())


def literal(value: object, data_type: str) -> Column:
    """Build a literal of any size, sent to Spark in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame inlined in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(literal(records, f"array<{struct.simpleString()}>"))
    )


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ``sorted_values`` less than ``value`` using binary search; 0 for null."""
    numbers = literal(list(sorted_values), "array<bigint>")
    steps = [1 << power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(numbers, count + step - 1) < value, count + step).otherwise(
            count
        )

    return F.aggregate(literal(steps, "array<int>"), F.lit(0), advance)


def uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)

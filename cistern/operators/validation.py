"""Declarative row validation. Rules are named conditions that a valid row must satisfy."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions.text import blank_to_null

FAILED_RULES = "failed_rules"


def validate(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_rules``: the comma-separated names of failed rules in order, or null if none.

    As with an SQL ``CHECK`` constraint, a condition that evaluates to null passes.
    """
    failed_rules = [F.when(~condition, name) for name, condition in rules.items()]
    return df.withColumn(FAILED_RULES, blank_to_null(F.concat_ws(",", *failed_rules)))


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows ``checked`` and the ``violations`` for each ``rule`` in a single scan."""
    rule_counts = [
        F.struct(F.lit(name).alias("rule"), F.count_if(~condition).alias("violations"))
        for name, condition in rules.items()
    ]
    totals_df = df.agg(F.count("*").alias("checked"), F.inline(F.array(*rule_counts)))
    return totals_df.select("rule", "checked", "violations")


def is_valid() -> Column:
    """Return a condition that is true for validated rows that passed every rule."""
    return F.col(FAILED_RULES).isNull()


def valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed every rule, without the ``failed_rules`` column."""
    return validated_df.filter(is_valid()).drop(FAILED_RULES)


def invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed at least one rule, with the ``failed_rules`` column."""
    return validated_df.filter(~is_valid())


def is_non_empty(col_name: str) -> Column:
    """Return a rule that requires a string column to be neither null nor empty."""
    return F.coalesce(F.col(col_name) != "", F.lit(False))


def has_max_length(col_name: str, max_length: int) -> Column:
    """Return a rule that limits a string column to ``max_length`` code points."""
    return F.length(col_name) <= max_length

"""Upsert by business key, with surrogate keys that stay stable across loads."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cistern.operators.cleaning import drop_missing

OUTCOME = "outcome"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

_ID_BUCKETS = 16_384


@dataclass(frozen=True)
class MergeRule:
    """How to merge a source row into a matching target row. The default is to overwrite it.

    ``replaces`` is the update condition; it takes the source and target rows as structs.
    ``combine`` maps columns, such as counters, to functions that compute the updated value from
    the target and source values. ``surrogate`` names the target's surrogate key column: existing
    rows keep their id and inserted rows get an unused one.
    """

    replaces: Callable[[Column, Column], Column] = lambda incoming, stored: F.lit(True)
    combine: Mapping[str, Callable[[Column, Column], Column]] = field(
        default_factory=dict
    )
    surrogate: str | None = None


def newer_by(
    *order_by: str, or_equal: bool = False
) -> Callable[[Column, Column], Column]:
    """Build a ``replaces`` condition that keeps the newer row. Target nulls count as oldest."""

    def is_newer(incoming: Column, stored: Column) -> Column:
        new, old = (
            F.struct(*(row[name] for name in order_by)) for row in (incoming, stored)
        )
        return new >= old if or_equal else new > old

    return is_newer


def assign_surrogate_keys(
    df: DataFrame, key: Sequence[str], id_col: str, offset: Column
) -> DataFrame:
    """Assign unique surrogate keys greater than ``offset`` to rows with distinct business keys.

    Keys are hashed into buckets that are numbered in parallel and then interleaved. This leaves
    gaps, but avoids a global sort and is deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint")
    )
    return df.withColumn(id_col, offset + (row_number - 1) * _ID_BUCKETS + bucket + 1)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    rule: MergeRule = MergeRule(),
) -> DataFrame:
    """Return ``target`` with ``source`` merged in and each row's ``outcome``. Never deletes rows.

    Both sides must have at most one row per key, so the joins cannot be skewed. Source rows with
    a null key are ignored. Updates also overwrite existing values with nulls. Inserts are handled
    separately so that assigning their surrogate keys does not reshuffle the whole target.
    """
    source = drop_missing(source, key)
    is_kept = F.col(OUTCOME) == KEPT
    columns = [
        F.when(is_kept, F.col(f"stored.{name}"))
        .otherwise(_merged_value(name, rule))
        .alias(name)
        for name in target.columns
    ]
    existing = _join_source_and_target(target, source, key, rule, "left").select(
        *columns, OUTCOME
    )

    inserts = source.join(target.select(*key), list(key), "left_anti")
    if rule.surrogate:
        inserts = assign_surrogate_keys(
            inserts, key, rule.surrogate, _max_surrogate_key(target, rule)
        )
    return existing.unionByName(
        inserts.select(*target.columns, F.lit(INSERTED).alias(OUTCOME))
    )


def get_changed_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    rule: MergeRule = MergeRule(),
    max_id: int | None = None,
) -> DataFrame:
    """Return only the rows that :func:`upsert` would insert or update.

    Reads only the key and the columns referenced by the rule from the target. If ``target`` was
    prefiltered to the source keys, ``max_id`` must be the maximum surrogate key of the full table.
    """
    changed = (
        _join_source_and_target(target, drop_missing(source, key), key, rule, "right")
        .filter(F.col(OUTCOME) != KEPT)
        .select(
            *(_merged_value(name, rule).alias(name) for name in target.columns), OUTCOME
        )
    )
    if not rule.surrogate:
        return changed
    offset = _max_surrogate_key(target, rule) if max_id is None else F.lit(max_id)
    return (
        assign_surrogate_keys(changed, key, "_new_id", offset)
        .withColumn(rule.surrogate, F.coalesce(rule.surrogate, "_new_id"))
        .drop("_new_id")
    )


def _join_source_and_target(
    target: DataFrame, source: DataFrame, key: Sequence[str], rule: MergeRule, how: str
) -> DataFrame:
    """Join the target (``stored``) to the source (``incoming``) and add each row's outcome."""
    join_condition = [
        F.col(f"stored.{name}") == F.col(f"incoming.{name}") for name in key
    ]
    outcome = (
        F.when(F.isnull(f"incoming.{key[0]}"), KEPT)
        .when(F.isnull(f"stored.{key[0]}"), INSERTED)
        .when(rule.replaces(F.struct("incoming.*"), F.struct("stored.*")), UPDATED)
        .otherwise(KEPT)
    )
    joined = target.alias("stored").join(source.alias("incoming"), join_condition, how)
    return joined.withColumn(OUTCOME, outcome)


def _merged_value(name: str, rule: MergeRule) -> Column:
    """Return a column's value for an inserted or updated row."""
    stored = F.col(f"stored.{name}")
    incoming = F.col(f"incoming.{name}")
    if name in rule.combine:
        combined = rule.combine[name](stored, incoming)
        return F.when(F.col(OUTCOME) == UPDATED, combined).otherwise(incoming)
    return stored if name == rule.surrogate else incoming


def _max_surrogate_key(target: DataFrame, rule: MergeRule) -> Column:
    return target.agg(F.greatest(F.max(rule.surrogate), F.lit(0))).scalar()

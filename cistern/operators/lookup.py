"""Join many rows to a table with one row per key, when a single key may hold most of them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20
SALT_BUCKETS = 4096
BLOOM_FILTER_WORDS = 1 << 19


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure the rows, uncompressed. That runs a job, so they should be stored or checkpointed."""
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Split each key's rows by a hash of ``spread_by``, and join each part on its own.

    A lookup row is repeated only for the parts that its key has, so rare keys cost nothing extra.
    """
    parts = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS)))
    repeated = parts.select(*on, "_salt").distinct().join(lookup, list(on))
    return parts.join(repeated, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast the lookup table if it :func:`fits_broadcast`, else use :func:`salted_join`."""
    if fits_broadcast(lookup, max_broadcast_bytes):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, spread_by, how)


def size_aware_join(
    rows: DataFrame, stored: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """As :func:`lookup_join`, for keys of few rows each: beyond the limit, a plain join does."""
    return rows.join(
        F.broadcast(stored) if fits_broadcast(stored) else stored, list(on), how
    )


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Drop, without a shuffle, most rows that have no partner in ``keys``, and none that has one.

    This is a blocked Bloom filter: a key sets three bits in one of ``words`` 64-bit words, so the
    broadcast has at most that many rows. It grows blunt beyond some ten keys per word, and an
    exact join must follow.
    """
    hashed = F.xxhash64(*on)
    word = F.pmod(F.shiftrightunsigned(hashed, 18), F.lit(words))

    def bit(shift: int) -> Column:
        position = F.shiftrightunsigned(hashed, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    bits = bit(0).bitwiseOR(bit(6)).bitwiseOR(bit(12))
    table = keys.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    passes = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bits) == bits)
    return rows.join(F.broadcast(table), passes, "left_semi")

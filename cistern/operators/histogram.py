"""Row counts per histogram bin and per band, including empty bins and bands."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cistern.functions.bands import Bands, bin_number
from cistern.functions.numbers import is_finite
from cistern.operators.cleaning import drop_missing
from cistern.operators.tally import WEIGHT, count_rows, mean, get_row_weight


def _count_per_bin(
    df: DataFrame, bin_no: Column, bin_col: str, num_bins: int
) -> DataFrame:
    """Return the row count ``n`` for every bin from 1 to ``num_bins``."""
    binned = df.select(
        bin_no.cast("int").alias(bin_col), get_row_weight(df).alias(WEIGHT)
    )
    all_bins = df.sparkSession.range(1, num_bins + 1, numPartitions=1).select(
        F.col("id").cast("int").alias(bin_col), F.lit(0).alias(WEIGHT)
    )
    return binned.unionByName(all_bins).groupBy(bin_col).agg(F.sum(WEIGHT).alias("n"))


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Return ``bin_no``, ``lower_edge``, ``upper_edge`` and ``n`` for equal-width bins.

    The bins span the finite values, or the value plus and minus 0.5 if all are equal. The result
    is empty if there are no finite values. Each bin includes its lower edge, and the last also
    includes the maximum. Decimals and integers are binned exactly. The input is scanned twice,
    so prefer passing a checkpointed frequency table.
    """
    value = F.col(column)
    if df.schema[column].dataType.simpleString() in ("tinyint", "smallint", "int"):
        value = value.cast("decimal(10,0)")
    finite = df.filter(is_finite(value))

    margin = F.when(F.min(value) == F.max(value), F.expr("0.5")).otherwise(0)
    bounds = F.struct(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )
    extent = finite.agg(bounds).scalar()
    low = F.col("extent.low")
    span = F.col("extent.high") - F.col("extent.low")
    bin_no = F.least(F.floor((value - low) * num_bins / span) + 1, F.lit(num_bins))

    def get_bin_edge(index: Column) -> Column:
        return (low * num_bins + span * index).cast("double") / num_bins

    return (
        _count_per_bin(finite.withColumn("extent", extent), bin_no, "bin_no", num_bins)
        .withColumn("extent", extent)
        .filter(low.isNotNull())
        .select(
            "bin_no",
            get_bin_edge(F.col("bin_no") - 1).alias("lower_edge"),
            get_bin_edge(F.col("bin_no")).alias("upper_edge"),
            "n",
        )
    )


def band_counts(df: DataFrame, column: str, bands: Bands) -> DataFrame:
    """Return ``band_no``, ``band`` and ``n`` for every band. Upper edges are inclusive."""
    in_range = df.filter(F.col(column) > bands.lower_edges[0])
    counts = _count_per_bin(
        in_range, bin_number(F.col(column), bands), "band_no", len(bands.labels)
    )
    return counts.select("band_no", bands.label(F.col("band_no")).alias("band"), "n")


def pivot_mean(
    df: DataFrame, band_by: str, bands: Bands, key: str, column: str
) -> DataFrame:
    """Return a column's ``n`` and ``mean`` for every combination of observed ``band`` and key.

    The result is in long format, so the keys need not be known in advance. Empty cells have a
    count of 0 and a null mean.
    """
    binned = drop_missing(df, [key, column]).filter(
        F.col(band_by) > bands.lower_edges[0]
    )
    binned = binned.withColumn("band", bin_number(F.col(band_by), bands))

    def agg_band(band_no: int, label: str) -> Column:
        in_band = F.col("band") == band_no
        return F.struct(
            F.lit(label).alias("band"),
            count_rows(df, in_band).alias("n"),
            mean(df, column, in_band).alias("mean"),
        )

    stats = F.array(
        *(agg_band(band_no, label) for band_no, label in enumerate(bands.labels, 1))
    )
    return (
        binned.groupBy(key)
        .agg(F.inline(stats))
        .withColumn("in_band", F.sum("n").over(Window.partitionBy("band")))
        .filter(F.col("in_band") > 0)
        .select("band", key, "n", "mean")
    )

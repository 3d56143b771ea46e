"""Audit queries that run directly on staging, without loading the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cistern.functions.numbers import percent
from cistern.operators.cleaning import drop_missing
from cistern.operators.ranking import top_k_by_count
from cistern.operators.validation import is_valid
from cistern.plans.wells import transform


def top_counties_from_staging(docs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` counties by the number of wells these documents would load."""
    accepted_df = transform.get_first_documents(docs, ["county"]).filter(
        transform.is_accepted()
    )
    conformed_df = transform.truncate_and_fill_defaults(
        accepted_df.select("ingest_seq", "well_id", "county")
    )
    wells = transform.deduplicate_by_stored_id(conformed_df)
    return top_k_by_count(wells, "county", k).withColumnRenamed("n", "wells")


def feed_quality(docs: DataFrame) -> DataFrame:
    """Return accepted document counts, rejections by reason and mean completeness per feed.

    A duplicate is attributed to the feed of the later document. Two grouping sets compute the
    counts per feed and the first document per well in a single scan. A feed's duplicate count is
    its total minus the documents that have no id or are the first for their well.
    """
    doc_quality = F.struct(
        "feed", is_valid().alias("valid"), transform.completeness_score().alias("score")
    )
    validated_df = transform.clean_and_validate(docs, transform.SCORED_COLUMNS).select(
        "ingest_seq",
        "feed",
        "well_id",
        F.col("well_id").isNull().alias("keyless"),
        doc_quality.alias("verdict"),
    )
    grouped_df = validated_df.groupingSets(
        [["feed"], ["well_id"]], "feed", "well_id"
    ).agg(
        (F.grouping("feed") == 0).alias("is_feed"),
        F.count("*").alias("documents"),
        F.count_if("keyless").alias("keyless"),
        F.min_by("verdict", "ingest_seq").alias("first"),
    )

    is_feed = F.col("is_feed")
    is_well = F.col("well_id").isNotNull()
    is_accepted = is_well & F.col("first.valid")
    doc_count = F.sum(F.when(is_feed, F.col("documents")))
    missing_id_count = F.sum(F.when(is_feed, F.col("keyless")))
    return grouped_df.groupBy(F.col("first.feed").alias("feed")).agg(
        doc_count.alias("documents"),
        F.count_if(is_accepted).alias("valid"),
        missing_id_count.alias("missing_well_id"),
        (doc_count - missing_id_count - F.count_if(is_well)).alias("duplicates"),
        F.count_if(is_well & ~is_accepted).alias("validation_errors"),
        percent(F.count_if(is_accepted), doc_count).alias("quality_pct"),
        F.avg(F.when(is_accepted, F.col("first.score"))).alias("mean_raw_score"),
    )


def duplicate_well_audit(docs: DataFrame) -> DataFrame:
    """Summarize conflicting values for each well with duplicate documents.

    A well is flagged ``lost`` if deduplication keeps an invalid first document over a later,
    valid one.
    """
    first_valid_seq = F.min(F.when(is_valid(), F.col("ingest_seq")))
    return (
        drop_missing(
            transform.clean_and_validate(docs, ["county", "hole_depth_m"]), ["well_id"]
        )
        .groupBy("well_id")
        .agg(
            F.count("*").alias("documents"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
            F.count_distinct("feed").alias("feeds"),
            F.count_distinct("county").alias("counties"),
            F.min("hole_depth_m").alias("min_depth_m"),
            F.max("hole_depth_m").alias("max_depth_m"),
            F.coalesce(first_valid_seq > F.min("ingest_seq"), F.lit(False)).alias(
                "lost"
            ),
        )
        .filter(F.col("documents") > 1)
    )

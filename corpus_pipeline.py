"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory of input tables.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cistern.llm import queries
from cistern.llm.classifier import score_quality
from cistern.llm.columns import unwrap_rows, wrap_rows
from cistern.llm.jaccard import drop_near_duplicates
from cistern.llm.mixing import apply_plan
from cistern.llm.storage import scratch_tables, stored
from cistern.llm.substrings import remove_repeated_spans


def _nest_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select ``text`` and the required columns, nesting the rest to avoid name collisions."""
    nested_df = wrap_rows(
        docs, **{name: F.col(name) for name in ("text", *required_columns)}
    )
    return nested_df.withColumn("row", F.col("row").withField("text", F.lit("")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier. Without training labels, all are kept."""
    model = queries.train_quality_model(spark, docs, sf_dir)
    scored_df = score_quality(wrap_rows(docs, text=F.col("text")), model)
    return unwrap_rows(scored_df.filter(F.col("score") >= queries.MIN_QUALITY))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of spans of 20+ words, updating ``n_chars`` for modified documents.

    Documents that lose all their words are dropped. Those that had none are left unchanged.
    """
    deduped_df = remove_repeated_spans(_nest_passthrough_columns(docs, "doc_id"))
    is_unchanged = F.col("n_removed") == 0
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(F.length("text"))
    return unwrap_rows(
        deduped_df.filter(is_unchanged | (F.col("n_removed") < F.col("n_words"))),
        **updated_columns
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    mixed_df = apply_plan(
        _nest_passthrough_columns(docs, "doc_id", "source"), queries.plan_mix(docs)
    )
    return unwrap_rows(mixed_df, text=F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per segment with its token IDs."""
    return queries.pack_corpus(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))

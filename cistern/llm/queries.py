"""Jobs that run each corpus operator on a data directory and return compact results for auditing.

The directory contains ``documents.parquet`` and, for the classifier, ``labels.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cistern.llm.classifier import QualityModel, score_quality, train_classifier
from cistern.llm.columns import normalize_whitespace
from cistern.llm.jaccard import jaccard_components
from cistern.llm.license_templates import TEMPLATES
from cistern.llm.licenses import distinct_labels, scan_licenses
from cistern.llm.mixing import build_mixing_plan, round_robin_weights
from cistern.llm.packing import pack_documents
from cistern.llm.quality_rules import evaluate_quality
from cistern.llm.sharding import assign_shards
from cistern.llm.storage import stored
from cistern.llm.substrings import remove_repeated_spans
from cistern.llm.tokens import tokenizer_file
from cistern.llm.training_order import write_training_order
from cistern.sources.tables import read_with_inferred_schema
from cistern.sources.workspace import new_scratch_path

N_SHARDS = 24
FOLDS = 5
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_COPIES = 2
SEQUENCE_LENGTH = 2048
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
# Use a byte-level vocabulary so that shards decode losslessly to the original texts.
SHARD_VOCABULARY = "byte_bpe_50k.json"
SHARD_END_ID = 50256
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with an inferred schema."""
    return read_with_inferred_schema(spark, data_dir, "documents")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards whose row counts differ by at most one."""
    content = F.col("text").cast("binary")
    digests = read_documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length(content), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32(F.coalesce(content, F.lit(b""))).alias("text_crc32"),
    )
    return assign_shards(stored(digests), N_SHARDS).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        # Bounded-load assignment depends on the other rows, so the shard after resharding
        # cannot be derived from the id alone.
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def is_held_out() -> Column:
    """Return true for the 20% of document ids that are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality classifier on the labeled documents, excluding the holdout set."""
    return train_classifier(
        docs,
        read_with_inferred_schema(spark, data_dir, "labels").filter(~is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets ``MIN_QUALITY``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return score_quality(docs, train_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 3-word shingle Jaccard similarity >= 0.9."""
    components = jaccard_components(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id")


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens."""
    return pack_documents(
        docs, tokenizer_file(PACKING_VOCABULARY), PACKING_END_ID, SEQUENCE_LENGTH
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed sequences."""
    return pack_corpus(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def plan_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, cycling source weights 5, 2 and 1, with up to two copies."""
    return build_mixing_plan(
        docs, round_robin_weights(SOURCE_WEIGHTS), MIX_RATIO, MAX_COPIES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    return plan_mix(read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "source",
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and a summary of ``BASE_PHRASES`` matches."""
    base_template_ids = [
        i
        for i, template in enumerate(TEMPLATES)
        if template.text.lower() in BASE_PHRASES
    ]
    scanned = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(base_template_ids)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans and return removed word counts and hashes of the remaining text."""
    digest = F.sha2(normalize_whitespace(F.col("text")), 256)
    deduplicated = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def write_training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled token shards to the shared scratch directory and return their manifest."""
    return write_training_order(
        read_documents(spark, data_dir),
        new_scratch_path(spark, "token-shards"),
        tokenizer_file(SHARD_VOCABULARY),
        SHARD_END_ID,
        key="epoch-0",
        sequence_length=SEQUENCE_LENGTH,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality check result for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir))

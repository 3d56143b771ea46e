"""Detect license text with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. With
words sorted by ascending corpus frequency, a matching pair must share a word in a prefix of both
sets (Xiao et al., 2008). Only those prefixes are joined, and length and positional filters prune
most remaining non-matches before the overlap is computed. All row processing stays in the JVM.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions.sharing import evaluate_once
from cistern.llm.columns import ascii_lower, literal, literal_table, split_words
from cistern.llm.license_templates import TEMPLATES, Template
from cistern.llm.storage import scratch_tables, stored

# Matches runs of lowercase ASCII letters, digits and non-ASCII characters.
TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STRIDE = 48
MATCHES_SCHEMA = (
    "array<struct<start:bigint,template:int,label:string,containment:double>>"
)

_INDEX_SCHEMA = """
    token int, template int, template_left int, required int, template_tokens array<int>,
    label string, phrase array<string>"""


def tokenize_template(text: str) -> list[str]:
    """Split a template into words using the same tokenization as for documents."""
    return re.findall(TOKEN, text.encode().lower().decode())


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.9,
    stride: int = STRIDE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score`` for each input row.

    Texts are split into overlapping blocks of ``2 * stride`` words, one every ``stride`` words, so
    any passage of up to ``stride + 1`` words is fully contained in a block. ``matches``, sorted by
    ``start``, lists every phrase occurrence and every block that contains at least
    ``min_containment`` of a non-phrase template's words. Each match includes its ``template``
    index, ``label`` and ``containment``. ``labels`` are distinct and sorted, and ``score`` is the
    maximum containment, or 0 if nothing matches. Duplicate rows are scanned independently, and
    null text is treated as empty.
    """
    template_words = [tokenize_template(template.text) for template in templates]
    if not 0 < min_containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    if (
        not template_words
        or stride < 1
        or not all(0 < len(words) <= stride + 1 for words in template_words)
    ):
        raise ValueError("There must be templates, each of 1 to stride + 1 words")
    vocabulary = sorted({word for words in template_words for word in words})

    with scratch_tables(docs.sparkSession) as materialize:
        # Out-of-vocabulary words cannot add to an overlap. Nulling them preserves word positions.
        words = F.transform(
            split_words(ascii_lower(F.col("text")), TOKEN),
            lambda word: F.when(word.isin(vocabulary), word),
        )
        tokenized = docs.select("doc_id", words.alias("words"))
        texts = materialize(
            tokenized.withColumns(
                {
                    "row": F.monotonically_increasing_id(),
                    "n_words": F.size("words").cast("long"),
                }
            )
        )
        token_ranks = _rank_tokens_by_frequency(texts, vocabulary)
        index = _build_prefix_index(
            templates, token_ranks, Fraction(str(min_containment))
        )
        matches = _verify_candidates(
            _find_candidates(_split_into_blocks(texts, stride), index, token_ranks),
            stride,
        )
        matches_by_row = matches.groupBy("row").agg(
            F.sort_array(F.collect_list("match")).alias("found")
        )
        matches_col = F.coalesce("found", literal([], MATCHES_SCHEMA))
        return stored(
            texts.join(matches_by_row, "row", "left").select(
                "doc_id",
                "n_words",
                matches_col.alias("matches"),
                distinct_labels(matches_col).alias("labels"),
                F.coalesce(F.array_max(matches_col["containment"]), F.lit(0.0)).alias(
                    "score"
                ),
            )
        )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels from an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))


def _rank_tokens_by_frequency(
    texts: DataFrame, vocabulary: Sequence[str]
) -> dict[str, int]:
    """Map each vocabulary word to its rank by ascending corpus frequency."""
    occurrences = texts.select(F.explode("words").alias("word")).dropna()
    counts = dict(occurrences.groupBy("word").count().collect())
    sorted_words = sorted(vocabulary, key=lambda word: counts.get(word, 0))
    return {word: rank for rank, word in enumerate(sorted_words)}


def _build_prefix_index(
    templates: Sequence[Template],
    token_ranks: Mapping[str, int],
    min_containment: Fraction,
) -> list[tuple]:
    """Build an index row for each template token that could be a match's first common token."""
    rows = []
    for template_id, template in enumerate(templates):
        words = tokenize_template(template.text)
        tokens = sorted({token_ranks[word] for word in words})
        required_overlap = (
            len(tokens) if template.phrase else math.ceil(min_containment * len(tokens))
        )
        phrase = words if template.phrase else None
        rows += [
            (
                token,
                template_id,
                len(tokens) - position,
                required_overlap,
                tokens,
                template.label,
                phrase,
            )
            for position, token in enumerate(
                tokens[: len(tokens) - required_overlap + 1]
            )
        ]
    return rows


def _split_into_blocks(texts: DataFrame, stride: int) -> DataFrame:
    def build_block(start: Column) -> Column:
        words = F.slice("words", start + 1, 2 * stride)
        return F.struct(start.cast("long").alias("block_start"), words.alias("block"))

    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride)
    )
    return texts.select("row", F.inline(F.transform(starts, build_block)))


def _find_candidates(
    blocks: DataFrame, index: Sequence[tuple], token_ranks: Mapping[str, int]
) -> DataFrame:
    """Return the block-template pairs that pass the prefix, length and positional filters."""
    indexed_tokens = {token for token, *_ in index}
    min_overlap = min(required_overlap for _, _, _, required_overlap, *_ in index)
    prefix_words = [
        word for word, token in token_ranks.items() if token in indexed_tokens
    ]
    rank_map = literal(token_ranks, "map<string,int>")
    tokens = F.transform(
        F.array_compact(F.array_distinct("block")), lambda word: rank_map[word]
    )
    prefix = F.slice(
        "tokens", 1, F.greatest(F.size("tokens") - min_overlap + 1, F.lit(0))
    )
    probes = (
        blocks.filter(F.exists("block", lambda word: word.isin(prefix_words)))
        .select("*", evaluate_once(F.sort_array(tokens)).alias("tokens"))
        .select("*", F.posexplode(prefix).alias("position", "token"))
    )
    # The index is safe to broadcast: its size is bounded by the number of template words.
    pairs = probes.join(
        F.broadcast(literal_table(blocks.sparkSession, index, _INDEX_SCHEMA)), "token"
    )
    passes_length_filter = F.size("tokens") >= F.col("required")
    overlap_upper_bound = F.least(F.size("tokens") - F.col("position"), "template_left")
    return pairs.filter(
        passes_length_filter & (overlap_upper_bound >= F.col("required"))
    )


def _verify_candidates(candidates: DataFrame, stride: int) -> DataFrame:
    """Check exact overlaps, deduplicate candidate pairs and return a ``match`` per occurrence."""
    common_tokens = F.array_intersect("tokens", "template_tokens")
    verified = candidates.select(
        "*", evaluate_once(common_tokens).alias("shared")
    ).filter(
        (F.size("shared") >= F.col("required"))
        & (F.array_min("shared") == F.col("token"))
    )
    # Blocks overlap, so only match phrases that start in the first half to avoid duplicates.
    phrase_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(stride - 1)),
        lambda offset: F.slice("block", offset + 1, F.size("phrase"))
        == F.col("phrase"),
    )
    offsets = F.when(F.col("phrase").isNull(), F.array(F.lit(0))).otherwise(
        phrase_offsets
    )
    match = F.struct(
        (F.col("block_start") + F.col("offset")).alias("start"),
        "template",
        "label",
        (F.size("shared") / F.size("template_tokens")).alias("containment"),
    )
    return verified.withColumn("offset", F.explode(offsets)).select(
        "row", match.alias("match")
    )

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cistern.llm.fingerprints import MinHash, add_fingerprints, fingerprint_to_hex
from tests.llm.support import (
    ascii_lower,
    apply_random_edits,
    create_documents_df,
    jaccard,
    make_document_rows,
    generate_text,
    get_shingles,
    add_edge_case_rows,
    split_words,
)


def spark_xxhash64(*parts):
    """Compute Spark's xxhash64 over byte-encoded values."""
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return state


def reference_fingerprint(text, minhash):
    word_hashes = [
        spark_xxhash64(w.encode()).to_bytes(8, "little")
        for w in split_words(ascii_lower(text))
    ]
    bin_minima = {}
    for start in range(max(len(word_hashes) - minhash.shingle_words, 0) + 1):
        shingle = word_hashes[start : start + minhash.shingle_words]
        shingle_hash = spark_xxhash64(minhash.seed.to_bytes(4, "little"), *shingle) >> 1
        bin_index = shingle_hash * minhash.bins >> 63
        bin_minima[bin_index] = min(
            shingle_hash, bin_minima.get(bin_index, shingle_hash)
        )
    packed = 0
    for bin_index in range(minhash.bins):
        donor_bin = next(
            candidate
            for candidate in minhash.donor_order(bin_index)
            if candidate in bin_minima
        )
        densified_hash = spark_xxhash64(
            bin_minima[donor_bin].to_bytes(8, "little"), bin_index.to_bytes(4, "little")
        )
        packed = (
            packed << minhash.bits
            | bin_minima.get(bin_index, densified_hash) % 2**minhash.bits
        )
    return f"{packed:0{minhash.bins * minhash.bits // 4}x}"


@pytest.mark.parametrize("kind", [MinHash(), MinHash(2, bins=64, bits=1, seed=3)])
def test_fingerprints_match_reference_implementation(spark, kind, assert_stays_in_jvm):
    rng = random.Random(0)
    rows = add_edge_case_rows(
        make_document_rows(generate_text(rng, n) for n in (4, 5, 6, 30, 300, 30_000))
    )
    docs = create_documents_df(spark, rows).withColumn("fingerprint", F.lit("replaced"))
    result_df = add_fingerprints(docs, kind).select(
        "text", fingerprint_to_hex(F.col("fingerprint"))
    )
    assert_stays_in_jvm(result_df)
    pairs = result_df.collect()
    assert len(pairs) == len(rows)
    assert [hex_digest for _, hex_digest in pairs] == [
        reference_fingerprint(text, kind) for text, _ in pairs
    ]


@pytest.mark.parametrize("bits, largest_error", [(1, 0.25), (8, 0.17)])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits, largest_error):
    rng = random.Random(1)
    minhash = MinHash(bits=bits)
    texts = [generate_text(rng, n) for n in (30, 1000) for _ in range(60)]
    pairs = [
        (t, apply_random_edits(rng, t, rng.choice([0, 1, 2, 9]) * len(t) // 200))
        for t in texts
    ]
    pairs += list(zip(texts, texts[1:]))
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    similarity = minhash.similarity(
        minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))
    )
    errors = [
        estimate - jaccard(get_shingles(a, 5), get_shingles(b, 5))
        for a, b, estimate in pairs_df.select("a", "b", similarity).collect()
    ]
    assert abs(mean(errors)) < 0.02 and max(map(abs, errors)) < largest_error


def test_minhash_edge_cases(spark):
    minhash = MinHash()
    null_text_fingerprint, blank_text_fingerprint = (
        minhash.fingerprint(F.lit(t).cast("string")) for t in (None, " ")
    )
    missing_fingerprint = F.lit(None).cast("array<bigint>")
    similarities = [
        minhash.similarity(null_text_fingerprint, other)
        for other in (blank_text_fingerprint, missing_fingerprint)
    ]
    assert tuple(spark.range(1).select(similarities).first()) == (1.0, None)
    assert add_fingerprints(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        MinHash(bins=100)

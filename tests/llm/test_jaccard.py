import random
from unittest import mock

import pytest

from cistern.llm import jaccard
from cistern.llm.groups import connected_components
from cistern.llm.jaccard import drop_near_duplicates, jaccard_components
from cistern.llm.storage import stored
from tests.llm.support import (
    WORDS,
    apply_random_edits,
    create_documents_df,
    find_connected_components,
    make_document_rows,
    generate_text,
    add_edge_case_rows,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(1, 9), WORDS[:3]) for _ in range(60)]
    for n_words, n_copies in ((150, 70), (40, 15), (600, 6), (20_000, 2)):
        base_text = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(5))
            for _ in range(n_copies)
        ]
        texts += [base_text.upper(), base_text.replace(" ", "\n ")]
    chain_words = generate_text(rng, 130).split()
    shared_passage = generate_text(rng, 50)
    texts += [" ".join(chain_words[start : start + 62]) for start in range(0, 66, 3)]
    texts += [
        f"{generate_text(rng, rng.randrange(30))} {shared_passage}" for _ in range(30)
    ]
    rng.shuffle(texts)
    return add_edge_case_rows(make_document_rows(texts, first=-20))


@pytest.mark.parametrize(
    "n, threshold, count_links, lane_sets",
    [(3, 0.9, False, 4), (5, 0.8, True, 8), (1, 0.5, True, 256), (2, 0.6, False, 2)],
)
def test_components_match_brute_force_reference(
    spark, rows, n, threshold, count_links, lane_sets
):
    expected = [
        (
            row["doc_id"],
            n_shingles,
            min({rows[i]["doc_id"] for i in component} - {None}, default=None),
        )
        + (degree,) * count_links
        for row, (n_shingles, degree, component) in zip(
            rows, find_connected_components(rows, n, threshold)
        )
    ]
    result_df = jaccard_components(
        create_documents_df(spark, rows), n, threshold, count_links, lane_sets
    )
    assert_same_rows(result_df.drop("version", "is_first"), expected)


def test_search_scales_linearly_for_large_near_duplicate_cluster(spark):
    base_text = generate_text(random.Random(2), 100)
    docs = create_documents_df(
        spark, make_document_rows(f"{base_text} serial{n}" for n in range(3000))
    )
    original_search = jaccard._searched
    row_counts = []

    def search_spy(tiles_df, threshold):
        row_counts.append(tiles_df.count())
        return original_search(tiles_df, threshold)

    with mock.patch.object(jaccard, "_searched", search_spy):
        result_df = jaccard_components(docs, lane_sets=30)
    assert collect_sorted_tuples(result_df.groupBy("component_id").count()) == [
        (0, 3000)
    ]
    assert sum(row_counts) < 3 * 3000


def test_similarity_threshold_is_inclusive(spark):
    a, b = ([f"{letter}{n}" for n in range(100)] for letter in "ab")
    texts = [" ".join(words) for words in (a, a[:90], b, b[:89])]
    result_df = jaccard_components(
        create_documents_df(spark, make_document_rows(texts)), 1, 0.9
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(1)
    text, other_text, unique_text = (generate_text(rng, 200) for _ in range(3))
    expected_rows = [
        (1, text),
        (1, other_text),
        (None, unique_text),
        (4, None),
        (5, None),
        (6, " "),
    ]
    duplicate_rows = [
        (1, text),
        (2, apply_random_edits(rng, text, 1)),
        (None, other_text),
        (4, None),
    ]
    docs = create_documents_df(
        spark,
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in expected_rows + duplicate_rows
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text", "version"),
        [(*row, "mine") for row in expected_rows],
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_connected_components_resolves_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    pairs = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 400))]
    edges_df = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs], "node long, root long"
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 400), 500)
    ]
    assert_same_rows(connected_components(stored(edges_df), stored), expected)

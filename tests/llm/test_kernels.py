"""The array code that runs inside tasks, against plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cistern.llm.arrays import merge_intervals, chunk_slices
from cistern.llm.differencing import balance_partitions, pack_bins
from cistern.llm.divide_skip import InvertedIndex
from cistern.llm.feistel import FeistelPermutation
from cistern.llm.mcd import chi_squared_quantile
from cistern.llm.shingles import ShingleSets
from cistern.llm.tokens import Encoder, tokenizer_file
from cistern.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, get_shingles, split_words

deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
TEXT_FRAGMENTS = [
    *"aAbZéİßΣſ.,'!1 \n\t\r\x0b\x00\x85\xa0日",
    "́",
    " ",
    "'s",
    "abcdefgh",
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)


@deterministic_settings
@given(texts)
def test_words_have_equal_hashes_just_if_they_are_equal(batch):
    words = Words(pa.array(["skipped", *batch], pa.string())[1:])
    expected = [split_words(text) for text in batch]
    assert words.counts.tolist() == list(map(len, expected))
    flat = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(flat)) == len(set(hashes)) == len(set(zip(flat, hashes, strict=True)))
    )


@deterministic_settings
@given(texts, st.integers(1, 6))
def test_shingle_sets_have_the_right_sizes_and_identities(batch, n):
    sets = ShingleSets(pa.array(batch, pa.string()), n)
    expected = [frozenset(get_shingles(text, n)) for text in batch]
    assert sets.sizes.tolist() == list(map(len, expected))
    digests = list(map(tuple, sets.digests()))
    assert len(set(expected)) == len(set(digests)) == len(set(zip(expected, digests)))


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_intervals_cover_the_same_and_do_not_touch(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    low, high = merge_intervals(starts, starts + lengths)
    covered = {n for start, length in spans for n in range(start, start + length)}
    assert [n for bounds in zip(low, high) for n in range(*bounds)] == sorted(covered)
    assert all(low[1:] > high[:-1])


def test_portions_cover_every_row_once():
    column = pa.array([None, "a" * 50, "", "b" * 5, "c" * 5, "d"])
    assert [i for rows in chunk_slices(column, 10) for i in range(6)[rows]] == list(
        range(6)
    )
    assert len(chunk_slices(column, 10)) > 1


@deterministic_settings
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=25),
    st.data(),
)
def test_divide_skip_finds_exactly_the_sets_with_enough_overlap(sets, data):
    tokens = np.array([token for tokens in sets for token in tokens])
    index = InvertedIndex(tokens, np.array(list(map(len, sets))))
    query = data.draw(st.integers(0, len(sets) - 1))
    for threshold in range(1, len(sets[query]) + 1):
        found = dict(zip(*index.search(query, threshold, np.ones(len(sets), bool))))
        overlaps = {
            number: len(sets[query] & other) for number, other in enumerate(sets)
        }
        assert found == {number: n for number, n in overlaps.items() if n >= threshold}


@pytest.mark.parametrize("n_windows, loads", [(2, [14, 16]), (3, [8, 11, 11])])
def test_differencing_on_the_textbook_example(n_windows, loads):
    assert (
        sorted(load for load, _ in balance_partitions([8, 7, 6, 5, 4], n_windows))
        == loads
    )


def test_the_window_count_rises_when_balanced_windows_overflow():
    assert (
        len(pack_bins([8, 7, 6, 5, 4], 16)),
        len(pack_bins([8, 7, 6, 5, 4], 15)),
    ) == (2, 3)


@deterministic_settings
@given(st.lists(st.integers(1, 50)))
def test_fitting_places_each_item_once_within_the_capacity(sizes):
    windows = pack_bins(sizes, 50)
    assert sorted(sum(windows, [])) == list(range(len(sizes)))
    assert all(0 < sum(sizes[item] for item in items) <= 50 for items in windows)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_a_feistel_permutation_is_a_bijection_with_an_inverse(size):
    permutation = FeistelPermutation(size, "key")
    numbers = np.arange(size)
    slots = permutation.apply(numbers)
    assert sorted(slots) == list(numbers) == list(permutation.invert(slots))


def test_a_feistel_permutation_depends_on_its_key_and_leaves_no_order():
    numbers = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(numbers), key).apply(numbers) for key in "ab"
    )
    for a, b in ((numbers, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03
    huge = FeistelPermutation(10**15, "a")
    assert list(huge.invert(huge.apply(numbers))) == list(numbers)
    with pytest.raises(ValueError):
        huge.apply(np.array([-1]))


def test_chi_squared_quantiles_match_the_tables():
    found = [chi_squared_quantile(*case) for case in ((0.975, 6), (0.5, 1), (0.95, 10))]
    assert found == pytest.approx([14.449, 0.455, 18.307], abs=1e-3)


@pytest.fixture(
    scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json", "marks starts"]
)
def tokenizer(request):
    if request.param.endswith(".json"):
        return Tokenizer.from_file(tokenizer_file(request.param))
    marking = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    marking.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    return marking


@pytest.fixture(scope="module")
def assert_encodes_alike(tokenizer):
    # So few slots that fragments keep displacing one another.
    encoder = Encoder(tokenizer.to_str(), slot_bits=6)

    def check(batch):
        ids, counts = encoder.encode(pa.array(batch, pa.string()), 7)
        whole = [
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in batch
        ]
        assert (ids.tolist(), counts.tolist()) == (
            sum(whole, []),
            list(map(len, whole)),
        )

    return check


@deterministic_settings
@given(texts)
def test_remembered_fragments_give_the_ids_of_whole_texts(assert_encodes_alike, batch):
    assert_encodes_alike(batch)


def test_encoding_odd_texts_and_every_latin_letter(assert_encodes_alike, monkeypatch):
    rng = random.Random(0)
    letters = list(map(chr, range(0x20, 0x250)))
    scrambled = [" ".join("".join(rng.choices(letters, k=3)) for _ in range(2000))]
    monkeypatch.setattr("cistern.llm.tokens._MAX_REMEMBERED_IDS", 1000)
    for batch in (EDGE_CASE_TEXTS, scrambled, [generate_text(rng, 500)] * 2):
        assert_encodes_alike(batch)


def test_word_hashes_spread_evenly():
    hashes = Words(pa.array([" ".join(map(str, range(64_000)))])).hashes()
    for part in (hashes >> 58, hashes & 63):
        assert 850 < min(Counter(part).values()) and max(Counter(part).values()) < 1150

"""Small test corpora and row-by-row reference implementations. All text is synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from tokenizers import Tokenizer

from cistern.llm.tokens import tokenizer_file

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = "an be ci do el fa gu hi jo ka lu mé no pü qi ro su ta".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two",
    "one  two\n",
    "no\xa0break\x1fhere \N{KELVIN SIGN} İ É é \x00 \N{DROPLET}",
    "x" * 30_000,
    "<|endoftext|> it's 3.14, isn't it?\r\n\r\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row version salt rank count lane node size spans cut arc group x stratum words".split()


def generate_vocabulary(size, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


WORDS = generate_vocabulary(3000)


def generate_text(rng, n_words, words=WORDS):
    return " ".join(rng.choices(words, k=n_words))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            WORDS, k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_document_rows(texts, first=0):
    return [{"doc_id": first + n, "text": text} for n, text in enumerate(texts)]


def add_edge_case_rows(rows):
    """Return the rows plus edge-case texts, a duplicate row, null IDs and an ID collision."""
    return [
        *rows,
        *make_document_rows(EDGE_CASE_TEXTS, first=1 << 40),
        rows[0],
        rows[1] | {"doc_id": None},
        {"doc_id": None, "text": None},
        rows[2] | {"doc_id": rows[3]["doc_id"]},
    ]


def create_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def get_shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def jaccard(a, b):
    return Fraction(len(a & b), len(a | b))


def find_connected_components(rows, shingle_size, threshold):
    """Return each row's shingle count, degree and connected component in the similarity graph."""
    shingle_sets = [get_shingles(row["text"], shingle_size) for row in rows]
    degrees = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (
            shingle_sets[i]
            and shingle_sets[j]
            and jaccard(shingle_sets[i], shingle_sets[j]) >= Fraction(str(threshold))
        ):
            degrees[i] += 1
            degrees[j] += 1
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return list(zip(map(len, shingle_sets), degrees, components))


def deduplicate_substrings(texts, window_size):
    """Return each text's words after removing all but the first occurrence of every n-gram."""
    seen, deduped = set(), []
    for text in texts:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduped.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduped


def token_ids(vocabulary_name, texts, eos_token_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]

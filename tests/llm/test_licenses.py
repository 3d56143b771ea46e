import random
from fractions import Fraction

import pytest

from cistern.llm.license_templates import NAMES, NOTICES, TEMPLATES, Template
from cistern.llm.licenses import STRIDE, scan_licenses, tokenize_template
from tests.llm.support import (
    WORDS,
    apply_random_edits,
    create_documents_df,
    make_document_rows,
    generate_text,
    add_edge_case_rows,
)
from tests.support.compare import assert_same_rows


def brute_force_matches(text, templates, containment, stride):
    """Match each template against every block, or at every word offset for phrase templates."""
    words, matches = tokenize_template(text or ""), []
    for template_id, template in enumerate(templates):
        template_words = tokenize_template(template.text)
        for start in range(0, len(words), 1 if template.phrase else stride):
            if template.phrase:
                score = Fraction(
                    words[start : start + len(template_words)] == template_words
                )
            else:
                overlap = set(template_words) & set(words[start : start + 2 * stride])
                score = Fraction(len(overlap), len(set(template_words)))
            if score >= Fraction(str(containment)):
                matches.append((start, template_id, template.label, float(score)))
    return len(words), sorted(matches)


def assert_matches_reference(scanned_df, rows, *scan_args):
    expected = []
    for row in rows:
        n_words, matches = brute_force_matches(row["text"], *scan_args)
        labels, scores = sorted({m[2] for m in matches}), [m[3] for m in matches]
        expected.append(
            (row["doc_id"], n_words, matches, labels, max(scores, default=0.0))
        )
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.matches)), row.labels, row.score)
        for row in scanned_df.collect()
    ]
    assert_same_rows(actual, expected)
    return {label for *_, labels, _ in actual for label in labels}


def test_detects_license_names_and_edited_notices_at_any_offset(
    spark, assert_stays_in_jvm
):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, n)} ({rng.choice(NAMES).text.upper()})"
        for n in range(2 * STRIDE + 3)
    ]
    for notice in NOTICES * 6:
        edited = apply_random_edits(rng, notice.text, rng.randrange(8))
        texts.append(
            f"{generate_text(rng, rng.randrange(150))} {edited} {generate_text(rng, 20)}"
        )
    texts += [
        "cc by cc by-nc by cc",
        "reserved rights all, license public general, all rights reservedé",
        f"{generate_text(rng, 30_000)} all_rights\nreserved",
    ]
    rows = add_edge_case_rows(make_document_rows(texts))
    scanned_df = scan_licenses(create_documents_df(spark, rows))
    assert_stays_in_jvm(scanned_df)
    labels = assert_matches_reference(scanned_df, rows, TEMPLATES, 0.9, STRIDE)
    assert labels == {template.label for template in TEMPLATES}


@pytest.mark.parametrize("containment", [0.5, 0.75])
def test_filters_have_no_false_negatives_when_all_words_are_common(spark, containment):
    rng, vocab = random.Random(1), WORDS[:25]
    templates = [
        Template(str(n), generate_text(rng, rng.randint(2, 9), vocab), n < 3)
        for n in range(12)
    ]
    rows = make_document_rows(
        generate_text(rng, rng.randrange(60), vocab) for _ in range(80)
    )
    scanned_df = scan_licenses(
        create_documents_df(spark, rows), templates, containment, stride=8
    )
    assert (
        len(assert_matches_reference(scanned_df, rows, templates, containment, 8)) > 6
    )


def test_handles_empty_input_and_rejects_oversized_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, []), stride=5)

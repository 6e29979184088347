import random

import pytest

from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from wearline.llm.licenses import scan_licenses


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(25)]
    templates = {
        " ".join(rng.sample(vocabulary, size)): f"t{i}"
        for i, size in enumerate([3, 5, 5, 8, 10])
    }
    rows = [
        (i, " ".join(rng.choices(vocabulary + ["other"] * 9, k=rng.randint(0, 70))))
        for i in range(150)
    ]
    expected = []
    for doc_id, text in rows:
        words = text.split()
        for template, label in templates.items():
            template_words = set(template.split())
            containment = {
                i: len(template_words & set(words[i : i + 20])) / len(template_words)
                for i in range(0, len(words) + 1, 10)
            }
            if (
                containment[best_offset := max(containment, key=containment.get)]
                >= threshold
            ):
                expected.append((doc_id, label, containment[best_offset], best_offset))
    result = scan_licenses(
        create_documents_df(spark, rows), templates, threshold=threshold
    ).collect()
    assert len(expected) > 10
    assert sorted(
        (row.doc_id, *notice) for row in result for notice in row.notices
    ) == sorted(expected)


def test_phrase_match_requires_consecutive_words(spark):
    rows = [
        (1, "MIT_License; cc-by, CC\nBY mit licenses"),
        (2, "mit\u00a0license apache the license émit license"),
    ]
    result = sorted(scan_licenses(create_documents_df(spark, rows)).collect())
    assert [row.n_words for row in result] == [8, 6]
    assert [list(map(tuple, row.places)) for row in result] == [
        [(0, "mit"), (2, "cc-by"), (4, "cc-by")],
        [],
    ]


def test_detects_wrapped_and_reworded_notice_at_end_of_long_text(spark):
    notice = "# Redistribution and use in source and binary forms, with or\n# without modification, are allowed"
    result = scan_licenses(
        create_documents_df(spark, [(1, f"{generate_text(30_000, 1)}\n{notice}")])
    ).first()
    assert [(notice.label, notice.containment) for notice in result.notices] == [
        ("bsd", 12 / 13)
    ]


def test_edge_case_rows_have_no_license_matches(spark):
    result = scan_licenses(create_documents_df(spark, make_edge_case_rows())).collect()
    assert sort_rows(result) == sort_rows(
        (i, len((text or "").split()), [], []) for i, text in make_edge_case_rows()
    )
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()

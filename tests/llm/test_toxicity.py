"""Tests for the toxicity classifier, using made-up words in place of real insults."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from wearline.llm import batches
from wearline.llm.toxicity import score_toxicity, train_toxicity_model
from wearline.sources.tables import create_small_dataframe

ROWS = [
    (i, generate_text(60, i) + (" Grumbix!! you snarfle" if i % 5 == 0 else ""))
    for i in range(300)
]


def labels(spark, rows):
    return create_small_dataframe(
        spark, [*rows, (None, 1), (1, None), (2, 7)], "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(
        create_documents_df(spark, ROWS),
        labels(spark, [(i, int(i % 5 == 0)) for i in range(200)]),
    )


def test_classifies_held_out_documents(spark, model):
    rows = score_toxicity(create_documents_df(spark, ROWS[200:]), model).collect()
    assert {row.doc_id for row in rows if row.predicted} == set(range(200, 300, 5))


def test_flags_toxic_suffix_of_long_document_but_not_edge_cases(spark, model):
    scored_df = score_toxicity(
        create_documents_df(
            spark,
            [
                *make_edge_case_rows(),
                (1, generate_text(40_000, 1) + " grumbix snarfle" * 900),
            ],
        ),
        model,
    )
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [row.doc_id for row in rows if row.predicted] == [1]
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 1 / 3), ([(3, 0), (4, 0)], 1 / 5), ([(0, 1), (5, 1)], 3 / 5)],
)
def test_score_falls_back_to_smoothed_prior_when_class_is_missing(spark, known, score):
    docs_df = create_documents_df(spark, ROWS[:6])
    rows = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels(spark, known))
    ).collect()
    assert [row.score for row in rows] == pytest.approx([score] * 6)


@pytest.mark.parametrize("portion", [3, 7, 1000])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, portion):
    monkeypatch.setattr(batches, "CHUNK_BYTES", portion)
    ngrams = batches.CharNGramHasher(range(2, 5), 30)(
        pa.array(["Éa, éA  baba!", "", "?", "ba"])
    )
    actual = Counter(pair for rows, buckets in ngrams for pair in zip(rows, buckets))
    texts = {0: " éa éa baba ", 3: " ba "}
    expected = Counter(
        (r, t[i : i + n])
        for r, t in texts.items()
        for n in (2, 3, 4)
        for i in range(len(t) - n + 1)
    )
    assert sorted((row, n) for (row, _), n in actual.items()) == sorted(
        (row, n) for (row, _), n in expected.items()
    )

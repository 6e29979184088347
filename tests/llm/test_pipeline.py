"""Tests for the corpus pipeline. The documents and credential defined here are synthetic."""

import pytest

from corpus_pipeline import COLUMNS, STAGES, run
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wearline.session import materialize_to_parquet
from wearline.sources.tables import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, small_fleet):
    benchmark_text = spark.read.parquet(f"{small_fleet}/benchmark.parquet").first().text
    texts = [
        generate_text(300, 0),
        "1 + 2",
        generate_text(300, 0).replace("k", "K"),
        f"{generate_text(300, 3)} {benchmark_text}",
    ]
    texts.append(f"{generate_text(300, 4)} password=made-up-value")
    docs = create_small_dataframe(
        spark,
        [(-9 + i, text, "xx", "web", len(text)) for i, text in enumerate(texts)],
        SCHEMA,
    )
    indices_by_stage = []
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, small_fleet))
        indices_by_stage.append(sorted(row.doc_id + 9 for row in docs.collect()))
    assert indices_by_stage == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4], [0, 4]]
    expected = [texts[0], f"{generate_text(300, 4)} [REDACTED]"]
    assert [(row.text, row.n_chars) for row in sorted(docs.collect())] == [
        (text, len(text)) for text in expected
    ]


@pytest.mark.parametrize(("position", "n_kept"), list(enumerate([7, 7, 11, 11, 7])))
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_fleet, position, n_kept
):
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, None)
        for doc_id, text in [*make_edge_case_rows(), (None, None)]
    ]
    docs = with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    stage = STAGES[position][1]
    result_df = stage(spark, docs, small_fleet)
    assert [name for name in result_df.columns if name != "copy"] == COLUMNS
    assert len(result_df.collect()) == n_kept
    assert stage(spark, docs.limit(0), small_fleet).isEmpty()


def test_pipeline_removes_duplicates_and_credentials(spark, small_fleet):
    mixture = run(spark, small_fleet).toPandas()
    assert len(mixture) > 100 and not mixture.duplicated(["text", "copy"]).any()
    assert not mixture.text.str.contains("AKIA[A-Z0-9]{16}|[0-9a-f]{24}").any()

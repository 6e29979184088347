"""Tests for language identification. All language samples and URLs are synthetic."""

import pytest
from pyspark.sql.functions import avg, col, expr, lit

from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wearline.llm.language import (
    UNDETERMINED,
    extract_document_evidence,
    drop_unidentified,
    identify_languages,
    extract_page_evidence,
    train_language_model,
)
from wearline.sources.tables import create_small_dataframe

SYLLABLES = {"de": "sch ung ach ein", "fr": "eau que oi è"}
AMBIGUOUS = "taxi"
EVIDENCE_SCHEMA = "id string, text string, declared string, host string"


def generate_language_text(language, seed):
    return f"{generate_text(60, seed, SYLLABLES[language])} {AMBIGUOUS}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_language_text(language, i), language)
        for i, language in enumerate(["de", "fr"] * 20)
    ]
    return train_language_model(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    hosts = {"de": "a.mill.example.co.uk", "fr": "b.bakery.org"}
    rows = [
        ("voter", generate_language_text(language, i), None, host)
        for language, host in hosts.items()
        for i in range(40)
    ]
    cases = {
        "declaration": ("de", AMBIGUOUS, "DE", None),
        "other declaration": ("fr", AMBIGUOUS, "fr", None),
        "suffix": ("de", AMBIGUOUS, None, "new.at"),
        "other suffix": ("fr", AMBIGUOUS, None, "new.fr"),
        "host": ("de", AMBIGUOUS, None, hosts["de"]),
        "sibling host": ("fr", AMBIGUOUS, None, "c.bakery.org"),
        "clear text": ("fr", generate_language_text("fr", "clear"), "de", hosts["de"]),
    }
    rows += [(name, *case[1:]) for name, case in cases.items()]
    predictions = {
        row.id: row
        for row in identify_languages(
            create_small_dataframe(spark, rows, EVIDENCE_SCHEMA), model
        ).collect()
    }
    assert {name: predictions[name].language for name in cases} == {
        name: case[0] for name, case in cases.items()
    }


def test_overrides_unreliable_declared_language(spark, model):
    rows = [
        ("voter", generate_language_text(actual, i), declared, None)
        for actual, declared in (("de", "fr"), ("fr", None))
        for i in range(60)
    ]
    predictions_df = identify_languages(
        create_small_dataframe(
            spark, [*rows, ("asked", AMBIGUOUS, "fr", None)], EVIDENCE_SCHEMA
        ),
        model,
    )
    assert predictions_df.filter("id = 'asked'").first().language == "de"


def test_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    rows = [
        ("script", "это выдуманный текст для проверки", "de", "a.de"),
        ("digits", "12 + 3", "de", ""),
        (None,) * 4,
    ]
    predictions = {
        row.id: row
        for row in identify_languages(
            create_small_dataframe(spark, rows, EVIDENCE_SCHEMA), model
        ).collect()
    }
    assert [row.accepted for row in predictions.values()] == [False] * 3
    assert (predictions["script"].language, predictions["digits"].language) == (
        UNDETERMINED,
        "de",
    )
    assert identify_languages(
        create_small_dataframe(spark, [], EVIDENCE_SCHEMA), model
    ).isEmpty()


def test_extracts_page_text_declared_language_and_host(spark):
    rows = [
        (
            1,
            "HTTPS://me@Shop.Example.de.:80/x",
            '<html xml:lang="de-AT"><script>a="</p>"</script><!-- b -->c&amp;<p>d',
        ),
        (2, "no address", '<meta http-equiv="Content-Language" content="fr">e<style>f'),
        (3, None, None),
    ]
    result = extract_page_evidence(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "page_id long, url string, html string")
        )
    ).collect()
    assert [
        (row.text and row.text.split(), row.declared, row.host) for row in result
    ] == [
        (["c", "d"], "de", "shop.example.de"),
        (["e"], "fr", ""),
        (None, None, None),
    ]


def test_keeps_edge_case_documents_only_if_they_contain_letters(spark, either_join):
    docs = create_documents_df(spark, make_edge_case_rows()).withColumns(
        {"lang": lit("xx"), "source": col("doc_id").cast("string")}
    )
    filtered_df = drop_unidentified(docs, train_language_model(docs))
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        make_edge_case_rows()[3:]
    )


def test_accuracy_on_held_out_documents(spark, fleet):
    docs = spark.read.parquet(f"{fleet}/documents.parquet")
    predictions_df = identify_languages(
        extract_document_evidence(docs),
        train_language_model(docs.filter("doc_id % 3 = 0")),
    )
    held_out_df = predictions_df.join(
        docs.filter("doc_id % 3 > 0"), col("id.doc_id") == col("doc_id")
    )
    assert (
        held_out_df.agg(avg(expr("int(accepted AND language = lang)"))).first()[0]
        > 0.98
    )

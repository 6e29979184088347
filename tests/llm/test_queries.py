import hashlib
import re

import pandas as pd
import pytest

from tests.support import assert_same_rows, run_sql
from wearline.llm import queries

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def texts(fleet):
    return (
        pd.read_parquet(f"{fleet}/documents.parquet")
        .set_index("doc_id")
        .text.fillna("")
        .sort_index()
    )


def test_nearest_vectors_match_reference_sql(spark, fleet):
    assert_same_rows(
        queries.nearest_vectors(spark, fleet),
        run_sql(queries.NEAREST_VECTORS_SQL, fleet, ["embeddings"]),
    )


def test_secret_report_hashes_base_pattern_matches(spark, fleet, texts):
    def serialize_matches(text):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                BASE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        return ",".join(span[2] for span in spans)

    report = queries.secret_report(spark, fleet).toPandas().set_index("doc_id")
    expected = texts.map(serialize_matches)
    assert report.base_sha256.to_dict() == {
        i: hashlib.sha256(s.encode()).hexdigest() for i, s in expected.items()
    }
    assert (
        report.n_assign.to_dict() == expected.str.count("assign").to_dict()
        and report.n_assign.any()
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, fleet, texts):
    items = pd.read_parquet(f"{fleet}/benchmark.parquet").text.str.upper()
    expected = {
        doc_id
        for doc_id, text in texts.str.upper().items()
        if any(item in text for item in items)
    }
    assert {
        row.doc_id
        for row in queries.benchmark_leaks(spark, fleet).where("contaminated").collect()
    } == expected


def test_duplicates_share_component_and_later_occurrences_are_fully_removed(
    spark, fleet, texts
):
    groups = queries.near_duplicate_groups(spark, fleet).toPandas().set_index("doc_id")
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (groups.component_id.groupby(texts).nunique() == 1).all()
    report = queries.repeat_report(spark, fleet).toPandas().set_index("doc_id")
    duplicates = report.loc[texts.duplicated() & (texts.str.len() >= 100)]
    assert (
        len(duplicates)
        and (duplicates.n_removed == duplicates.n_bytes).all()
        and (duplicates.n_spans == 1).all()
    )
    assert set(duplicates.kept_sha256) == {hashlib.sha256().hexdigest()}


def test_flags_held_out_toxic_documents(spark, sample_tables):
    sf_dir = f"{sample_tables}/sf0.1"
    scores = (
        queries.toxicity_scores(spark, sf_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sf_dir}/labels.parquet"))
    )
    positive_rate = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert positive_rate[0] < 0.01 and positive_rate[1] > 0.9


def test_license_report_combines_notices_with_base_labels(spark, fleet, texts):
    report = (
        queries.license_report(spark, fleet).toPandas().set_index("doc_id").sort_index()
    )
    assert report.base_labels.str.contains("mit").equals(
        texts.str.contains("(?i)mit license")
    )
    assert report.labels.str.contains("cc-by-nc").equals(texts.str.contains("CC BY-NC"))
    assert (report.score > 0).equals(
        report.labels != ""
    ) and report.first_word.isna().equals(report.n_base == 0)


def test_identifies_language_of_pages_and_documents(spark, small_fleet):
    predictions = queries.languages(spark, small_fleet).toPandas()
    pages = pd.read_parquet(f"{small_fleet}/pages.parquet").merge(
        predictions, how="left"
    )
    assert predictions.doc_id.count() == len(
        pd.read_parquet(f"{small_fleet}/documents.parquet")
    )
    assert (pages.language == pages.url.str.split("/").str[3]).mean() > 0.9


def test_mixture_matches_target_weights(spark, fleet):
    rates = queries.mixture_rates(spark, fleet).toPandas()
    token_shares = (
        rates.posteriors.map(pd.Series) * rates.rate * rates.n_tokens
    ).sum() / rates.n_tokens.sum()
    assert dict(zip(sorted(queries.DOMAIN_WEIGHTS), token_shares)) == pytest.approx(
        queries.DOMAIN_WEIGHTS, abs=1e-3
    )

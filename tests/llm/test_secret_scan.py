"""Tests for secret scanning and redaction. All credentials are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, sort_rows, make_edge_case_rows
from wearline.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from wearline.llm.trigrams import MATCH_ALL, build_index, candidates, regex_to_query

TEXTS = [
    '😀é PassWord = \'made-up-1\' and API_KEY":"madeup22" apikey=short',
    "token:token: abcdefgh",
    "token=" + "0a" * 12 + " " + "f" * 23,
    "AKIA" + "X" * 15 + " AKIA" + "X" * 16 + "AKIA" + "1" * 30,
    "ghp_" + "x" * 36 + " https://nobody:made-up@example.com Bearer " + "y" * 20,
    "-----BEGIN RSA PRIVATE KEY-----\nmadeup\n-----END RSA PRIVATE KEY----- ſecret=abcdefg",
    "secret=abcdef;" * 3000,
]
ROWS = [
    *enumerate(TEXTS, -2),
    (None, TEXTS[0]),
    (0, "plain words"),
    *make_edge_case_rows(),
]
PATTERNS = [rule.pattern for rule in DEFAULT_RULES] + [
    "ab(cd|e+)fg?h{2,}",
    "(abc)*de[fg]x{4}",
    "a[^b]cde|É(?:xy){2}z",
]


def find_secrets_reference(text, rules):
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=25, deadline=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        regex_to_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))).lower(),
    )


def test_only_patterns_with_required_trigrams_prune_candidates(spark):
    assert regex_to_query("AKIA[A-Z0-9]+").trigrams == {"aki", "kia"}
    assert regex_to_query("[0-9a-f]{24,}") == regex_to_query("abc|de") == MATCH_ALL
    docs = create_documents_df(
        spark, [(0, "aki"), (1, "kia AKI"), (2, "kia"), (64, "nothing"), (191, "akia")]
    )
    result = candidates(build_index(docs), [regex_to_query("AKIA")]).collect()
    assert sorted(map(tuple, result)) == [(0, [0b10]), (2, [-(2**63)])]


@pytest.mark.parametrize("rules", [DEFAULT_RULES, DEFAULT_RULES[2:3]])
def test_spans_match_full_scan(spark, rules):
    result = find_secrets(create_documents_df(spark, ROWS), rules).collect()
    expected = [(doc_id, find_secrets_reference(text, rules)) for doc_id, text in ROWS]
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in result
    ) == sort_rows(expected)


def test_full_trigram_index_supports_custom_rules(spark):
    docs = create_documents_df(spark, [(1, "a pin 1234"), (2, "a pin"), (3, None)])
    result_df = find_secrets(
        docs, [SecretRule("pin", "pin [0-9]{4}")], build_index(docs)
    )
    assert {row.doc_id: len(row.spans) for row in result_df.collect()} == {
        1: 1,
        2: 0,
        3: 0,
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_data(
    spark, either_join
):
    docs = create_documents_df(
        spark, [(64 * i, text) for i, text in enumerate([*TEXTS[:4], None, ""])]
    )
    masked_df = redact_secrets(docs, mask="#")
    assert masked_df.drop("text").exceptAll(docs.drop("text")).isEmpty()
    expected = [
        "😀é #' and #\" apikey=short",
        TEXTS[1],
        "# " + "f" * 23,
        "AKIA" + "X" * 15 + " #",
        None,
        "",
    ]
    assert [row.text for row in sorted(masked_df.collect())] == expected


def test_handles_empty_corpus_and_rejects_rule_matching_empty_string(spark):
    assert find_secrets(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="empty string"):
        SecretRule("anything", "x*")

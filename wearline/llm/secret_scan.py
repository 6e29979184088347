"""Credential detection and redaction. A trigram index prefilters the texts, so each rule only runs on candidates."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wearline.llm.corpus import broadcast_if_small, evaluate_once, text_or_empty
from wearline.llm.trigrams import (
    MATCH_ALL,
    all_of,
    build_index,
    candidates,
    regex_to_query,
    with_bitmap_slots,
)
from wearline.session import materialize_to_parquet


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that selects leftmost, non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped. The pattern must have the same
    semantics in Python and Java, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if re.search(self.pattern, ""):
            raise ValueError(f"The rule {self.kind!r} matches the empty string.")


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the documented formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

_SPANS_SCHEMA = "array<struct<start: long, rule: int, end: long, kind: string>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, with ``start``, ``rule`` (its index), ``end`` and ``kind`` per match.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start and then by rule, and
    spans from different rules may overlap. Null and empty texts have no spans. There is one output row per input row,
    including rows with null or duplicate ids. Other columns are ignored, and empty input returns an empty DataFrame.

    A rule with no required trigrams falls back to a full scan. Pass a saved ``build_index(docs)`` as ``index`` to try
    new rules without reindexing. By default, only the trigrams that the rules require are indexed.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of overlapping secrets in ``text`` with ``mask``, preserving all rows and columns."""
    spans = col("spans")
    running_max_ends = _prefix_scan(
        concat(array(lit(0).cast("long")), spans["end"]), greatest
    )
    gap_ends = array_append(spans["start"], length("text").cast("long"))

    def build_segment(gap_end: Column, i: Column) -> Column:
        gap_start = col("reach")[i]
        gap = substring(
            "text", (gap_start + 1).cast("int"), (gap_end - gap_start).cast("int")
        )
        return when(
            gap_end >= gap_start,
            concat(gap, when(i < F.size(spans), mask).otherwise("")),
        )

    redacted_text = when(
        F.size(spans) > 0, array_join(transform(gap_ends, build_segment), "")
    )
    row = col("row").withField("text", coalesce(redacted_text, "row.text"))
    return (
        _scan_documents(docs, rules, None)
        .withColumn("reach", evaluate_once(running_max_ends))
        .select(inline(array(row)))
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Apply the rules and return ``doc_id``, ``text``, ``spans`` and the full input ``row`` as a struct."""
    queries = [regex_to_query(rule.pattern) for rule in rules]
    selective_queries = [query for query in queries if query != MATCH_ALL]
    index = (
        build_index(docs, all_of(selective_queries).trigrams)
        if index is None
        else index
    )
    texts = with_bitmap_slots(
        docs.select(
            "doc_id", text_or_empty(docs).alias("text"), struct("*").alias("row")
        )
    )
    texts_with_bitmaps = texts.join(
        broadcast_if_small(
            materialize_to_parquet(candidates(index, selective_queries))
        ),
        "block",
        "left",
    )

    span_arrays = [array().cast(_SPANS_SCHEMA)]
    for rule_index, (rule, query) in enumerate(zip(rules, queries)):
        is_match = col("text").rlike(rule.pattern)
        if query != MATCH_ALL:
            bitmap = coalesce(col("matches")[selective_queries.index(query)], lit(0))
            is_match = (bitmap.bitwiseAND(col("bit")) != 0) & is_match
        span_arrays.append(
            when(is_match, _find_match_spans(rule, rule_index)).otherwise(
                span_arrays[0]
            )
        )
    return texts_with_bitmaps.select(
        "doc_id",
        "text",
        "row",
        evaluate_once(sort_array(concat(*span_arrays))).alias("spans"),
    )


def _find_match_spans(rule: SecretRule, rule_index: int) -> Column:
    """Compute a rule's spans from cumulative match and gap lengths, since Spark does not expose match offsets."""
    sizes = transform(
        regexp_extract_all("text", lit(rule.pattern), 0), lambda match: length(match)
    )
    end_deltas = zip_with(
        split("text", rule.pattern),
        sizes,
        lambda gap, size: (length(gap) + size).cast("long"),
    )

    def build_span(end: Column, size: Column) -> Column:
        return struct(end - size, lit(rule_index), end, lit(rule.kind))

    spans = zip_with(
        _prefix_scan(end_deltas, lambda a, b: a + b), sizes, build_span
    ).cast(_SPANS_SCHEMA)
    values = regexp_extract_all("text", lit(rule.pattern), rule.group)
    return array_compact(
        zip_with(
            spans,
            values,
            lambda span, value: when(length(value) >= rule.min_length, span),
        )
    )


def _prefix_scan(values: Column, combine) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, of a non-empty array.

    Uses recursive doubling (Hillis-Steele) to stay fast when there are many matches.
    """

    def scan_level(acc: Column, level: Column) -> Column:
        step = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: when(i >= step, combine(x, acc[i - step])).otherwise(x)
        )

    return aggregate(
        sequence(lit(0), log2(F.size(values)).cast("int")), values, scan_level
    )

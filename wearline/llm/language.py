"""Language identification that combines text features with source metadata.

    P(language | all) ∝ P(text | language) × P(declaration | language) × P(language | host)

The text likelihood comes from character trigrams. The other two factors are estimated from the corpus itself, using
each text's posterior as a soft vote. Priors are smoothed hierarchically: host towards domain, domain towards top-level
domain (TLD), and TLD towards the whole corpus. The likelihood dominates for long texts, while short texts rely more
on the metadata.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    create_map,
    element_at,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from wearline.llm.batches import CharNGramHasher, chunks
from wearline.llm.corpus import (
    array_sum,
    document_key,
    join_group_values,
    evaluate_once,
    softmax,
    sample_training_data,
    text_or_empty,
    with_group_aggregate,
    exclude_documents,
)
from wearline.session import materialize_to_parquet

# Language code used when no trained language scores higher than the uniform baseline.
UNDETERMINED = "und"
# Country-code TLDs, grouped by their predominant language.
TLDS_BY_LANGUAGE = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
# Prior weight given to a declared language or country-code TLD before corpus evidence is applied.
HINT_PRIOR_WEIGHT = 0.8

_ORDER, _BITS = 3, 17
# Smoothing: the fraction of a language's probability mass spread uniformly over all trigrams, including unseen ones.
_UNSEEN_SHARE = 2.0**-8
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&(?:#?\w{1,8});"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed trigrams, one row per language. The first language is ``UNDETERMINED``."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(
    docs_df: DataFrame, rows_per_language: int = 2_000
) -> LanguageModel:
    """Train a character trigram model on at most ``rows_per_language`` documents for each non-null ``lang``."""
    labels_df = docs_df.select("doc_id", col("lang").alias("label")).filter(
        col("label") != UNDETERMINED
    )
    sample_df, label_counts = sample_training_data(
        docs_df, labels_df, rows_per_language
    )
    languages = [UNDETERMINED, *label_counts]
    hasher = _get_trigram_hasher()
    shape = (len(languages), 1 << _BITS)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(shape, np.int64).ravel()
        for chunk in chunks(batches):
            language_ids = np.array(
                [languages.index(label) for label in chunk["label"].to_pylist()]
            )
            for rows, buckets in hasher(chunk["text"]):
                np.add.at(partition_counts, language_ids[rows] << _BITS | buckets, 1)
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partition_counts),
                "n": partition_counts[partition_counts > 0],
            }
        )

    cells = (
        sample_df.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts[0] = 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        languages, np.log((1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / shape[1])
    )


def extract_page_evidence(pages_df: DataFrame) -> DataFrame:
    """Extract ``id``, visible ``text``, ``declared`` language and ``host`` from ``page_id``, ``url`` and ``html``."""
    declarations = [
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _DECLARATION_PATTERNS
    ]
    return pages_df.select(
        col("page_id").alias("id"),
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        coalesce(*declarations).alias("declared"),
        regexp_extract(lower("url"), _HOST_PATTERN, 1).alias("host"),
    )


def extract_document_evidence(docs_df: DataFrame) -> DataFrame:
    """Extract evidence from plain documents: the key as ``id``, ``text``, null ``declared``, ``source`` as ``host``."""
    declared = lit(None).cast("string").alias("declared")
    return docs_df.select(
        document_key(docs_df).alias("id"), "text", declared, col("source").alias("host")
    )


def identify_languages(
    evidence_df: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.6,
    prior_votes: float = 10.0,
) -> DataFrame:
    """Predict the language of each row of ``id``, ``text``, ``declared`` and ``host``.

    Returns ``id``, ``language``, ``confidence`` (its posterior), ``text_language`` (the text-only prediction) and
    ``accepted``. A row is accepted if it contains letters and a trained language reaches ``min_confidence``. A null or
    empty declaration or host is ignored. Ties go to ``UNDETERMINED``, then to the first language code. At each
    smoothing level, the parent prior has a pseudocount of ``prior_votes`` texts.

    Every row gets a prediction and contributes its vote, even with a null or duplicate id. Null text is treated as
    having no letters, extra columns are ignored, and empty input produces empty output.
    """
    languages = model.languages
    scored_df = materialize_to_parquet(_compute_text_likelihoods(evidence_df, model))
    vote_sums = array(*[F.sum(col("vote")[i]) for i in range(len(languages))])
    totals = [(total or 0.0) + 1 for total in scored_df.agg(vote_sums).first()[0]]
    global_prior = lit([total / sum(totals) for total in totals])
    df = _with_group_votes(scored_df, vote_sums)

    def update_prior(prior: Column, group_col: str, excluded_col: str) -> Column:
        """Update a prior with a group's votes, excluding those of the current row or of a subgroup applied later."""
        other_votes = zip_with(
            group_col,
            excluded_col,
            lambda total, excluded: greatest(total - excluded, lit(0.0)),
        )
        total_weight = array_repeat(
            array_sum(other_votes) + prior_votes, len(languages)
        )
        return evaluate_once(
            zip_with(
                zip_with(other_votes, prior, lambda n, p: n + prior_votes * p),
                total_weight,
                lambda n, w: n / w,
            )
        )

    tld_map = create_map(
        *[
            lit(x)
            for code, tlds in TLDS_BY_LANGUAGE.items()
            for tld in tlds
            for x in (tld, code)
        ]
    )
    df = df.withColumn(
        "prior",
        _apply_hint_to_prior(
            try_element_at(tld_map, col("suffix")), global_prior, languages
        ),
    )
    for group_col, excluded_col in (
        ("suffix_votes", "domain_votes"),
        ("domain_votes", "host_votes"),
        ("host_votes", "vote"),
    ):
        df = df.withColumn("prior", update_prior(col("prior"), group_col, excluded_col))
    df = df.withColumn(
        "claim",
        update_prior(
            _apply_hint_to_prior(col("declared"), global_prior, languages),
            "declared_votes",
            "vote",
        ),
    )

    host_prior = when(col("host") != "", col("prior")).otherwise(global_prior)
    declared_prior = when(col("declared") != "", col("claim")).otherwise(global_prior)
    logits = transform(
        "log_likelihoods",
        lambda x, i: x + log(host_prior[i] * declared_prior[i] / global_prior[i]),
    )
    predictions_df = df.withColumn("logits", evaluate_once(logits)).select(
        "id",
        _argmax_language("logits", languages).alias("language"),
        array_max(softmax(col("logits"))).alias("confidence"),
        _argmax_language("log_likelihoods", languages).alias("text_language"),
        "has_letters",
    )
    is_accepted = (
        col("has_letters")
        & (col("language") != UNDETERMINED)
        & (col("confidence") >= min_confidence)
    )
    return predictions_df.withColumn("accepted", is_accepted).drop("has_letters")


def drop_unidentified(
    docs_df: DataFrame, model: LanguageModel, **settings: float
) -> DataFrame:
    """Drop documents that ``identify_languages`` does not accept, preserving all columns."""
    predictions_df = identify_languages(
        extract_document_evidence(docs_df), model, **settings
    )
    return exclude_documents(
        docs_df, predictions_df.filter("NOT accepted").select(col("id").alias("doc"))
    )


def _get_trigram_hasher() -> CharNGramHasher:
    return CharNGramHasher(range(_ORDER, _ORDER + 1), _BITS)


def _compute_text_likelihoods(
    evidence_df: DataFrame, model: LanguageModel
) -> DataFrame:
    """Replace ``text`` with ``log_likelihoods``, ``has_letters`` and ``vote`` (all zeros if there are no letters)."""
    hasher = _get_trigram_hasher()
    weights_bc = evidence_df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            scores = np.zeros((len(weights_bc.value), len(chunk)))
            for rows, buckets in hasher(chunk["text"]):
                scores += [
                    np.bincount(rows, log_probs[buckets], len(chunk))
                    for log_probs in weights_bc.value
                ]
            # Each character appears in _ORDER overlapping n-grams, so divide to count it only once.
            yield chunk.drop_columns("text").append_column(
                "log_likelihoods", pa.array((scores.T / _ORDER).tolist())
            )

    metadata_cols = [
        lower(coalesce(name, lit(""))).alias(name) for name in ("declared", "host")
    ]
    df = evidence_df.select(
        "id", *metadata_cols, text_or_empty(evidence_df).alias("text")
    )
    schema = StructType(
        [
            *df.drop("text").schema.toNullable(),
            *StructType.fromDDL("log_likelihoods array<double>"),
        ]
    )
    scored_df = df.mapInArrow(score_batches, schema).withColumn(
        "has_letters", col("log_likelihoods")[0] < 0
    )
    vote = when(col("has_letters"), softmax(col("log_likelihoods"))).otherwise(
        col("log_likelihoods")
    )
    return scored_df.withColumn("vote", vote)


def _with_group_votes(scored_df: DataFrame, vote_sums: Column) -> DataFrame:
    """Add each row's TLD as ``suffix``, and the vote totals for its declared language, TLD, domain and host."""
    levels = ("declared", "suffix", "domain", "host")
    origins_df = materialize_to_parquet(
        scored_df.groupBy("host", "declared").agg(
            vote_sums.alias("vote"), count("*").alias("n_rows")
        )
    )
    origins_df = origins_df.withColumn(
        "domain", regexp_extract("host", _DOMAIN_PATTERN, 1)
    )
    origins_df = origins_df.withColumn("suffix", substring_index("host", ".", -1))
    for level in levels:
        origins_df = materialize_to_parquet(
            with_group_aggregate(origins_df, level, f"{level}_votes", vote_sums)
        )
    join_key = struct("host", "declared")
    group_votes = struct("suffix", *[f"{level}_votes" for level in levels])
    origins_df = origins_df.withColumns({"origin": join_key, "groups": group_votes})
    return join_group_values(
        scored_df.withColumn("origin", join_key), origins_df, "origin", "groups"
    ).select(*scored_df.columns, "groups.*")


def _apply_hint_to_prior(
    hint: Column, global_prior: Column, languages: Sequence[str]
) -> Column:
    """Interpolate the global prior towards the hinted language if it is one of ``languages``."""

    def interpolate(probability: Column, language: Column) -> Column:
        return (1 - HINT_PRIOR_WEIGHT) * probability + HINT_PRIOR_WEIGHT * (
            language == hint
        ).cast("double")

    return when(
        hint.isin(languages), zip_with(global_prior, lit(languages), interpolate)
    ).otherwise(global_prior)


def _argmax_language(logits_col: str, languages: Sequence[str]) -> Column:
    return element_at(
        lit(languages), array_position(logits_col, array_max(logits_col)).cast("int")
    )

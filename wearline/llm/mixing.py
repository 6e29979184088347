"""Corpus resampling to target domain weights when domain membership is probabilistic.

A naive Bayes classifier, trained on a labelled table, gives every document a posterior over the domains. A document
sampled at a given rate then adds rate * tokens * posterior to each domain's expected token total. The rates are fitted
to the target totals by projected gradient descent on the squared errors. Each step runs one aggregation over the
documents and collects only one value per domain to the driver.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    nvl,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wearline.llm.corpus import (
    broadcast_if_small,
    document_key,
    select_keyed_text,
    evaluate_once,
    softmax,
    sample_training_data,
    deterministic_uniform,
)
from wearline.session import materialize_to_parquet

# Number of hashed word features. This bounds the size of the broadcast classifier.
NUM_FEATURES = 1 << 17
# Interpolation weight for smoothing each domain's word distribution toward the mean of all domains.
SMOOTHING = 0.1
UNLABELLED = "unlabelled"

_STEPS_PER_TABLE = 12


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target (``wanted``) and ``expected`` token totals per domain.

    ``rates`` has one row per distinct document: ``doc`` (the key), ``doc_id``, ``n_rows`` (its input row count),
    ``n_tokens``, ``domain`` (the most likely, with ties broken by name), ``posteriors`` (in the order of ``wanted``),
    ``rate``, and ``copies`` (the rate after seeded stochastic rounding).
    """

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]
    converged: bool

    def sample(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of the fitted corpus ``copies`` times, numbered from 1 in the ``copy`` column."""
        copy_counts = broadcast_if_small(
            self.rates.filter("copies > 0").select("doc", "copies")
        )
        rows = docs.select(
            document_key(docs).alias("doc"), struct("*").dropFields("copy").alias("row")
        )
        return rows.join(copy_counts, "doc").select(
            "row.*", explode(sequence(lit(1), "copies")).alias("copy")
        )


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 8.0,
    rows_per_domain: int = 2_000,
    tolerance: float = 1e-5,
    max_steps: int = 200,
    seed: int = 42,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] that allocate ``total_tokens`` across domains according to ``weights``.

    ``total_tokens`` defaults to the corpus token count, where a token is a run of non-whitespace characters.
    ``labels`` (``doc_id``, ``label``) gives the domain of a subset of documents, and the classifier is trained on at
    most ``rows_per_domain`` per domain. Weights are normalized to sum to 1 over the labelled domains, and missing
    weights default to 0. If no labelled domain has a weight, or there are no labels, the corpus keeps its proportions.
    Infeasible targets are approximated as closely as the bounds allow.

    Null and empty texts get the prior as their posterior and a rate of 0. Duplicate rows share a rate and all count
    toward the totals. Other columns are ignored, and an empty corpus has no rates. Warns if the fit has not converged
    after ``max_steps``.
    """
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    domains, scored_docs = compute_domain_posteriors(docs, labels, rows_per_domain)
    scored_docs = materialize_to_parquet(scored_docs).withColumns(
        {"rate": lit(1.0), "previous": lit(1.0)}
    )
    corpus_totals = _compute_expected_totals(scored_docs, len(domains))
    domain_weights = [weights.get(domain, 0.0) for domain in domains]
    domain_weights = domain_weights if any(domain_weights) else corpus_totals
    token_budget = sum(corpus_totals) if total_tokens is None else total_tokens
    targets = [
        token_budget * weight / (sum(domain_weights) or 1) for weight in domain_weights
    ]
    scored_docs, expected, converged = _optimize_rates(
        scored_docs,
        targets,
        corpus_totals,
        float(max_rate),
        tolerance * token_budget,
        max_steps,
    )
    if not converged:
        warnings.warn(
            f"The mixture's rates were still moving after {max_steps} steps.",
            stacklevel=2,
        )

    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    argmax_position = array_position("posteriors", array_max("posteriors")).cast("int")
    rates = materialize_to_parquet(scored_docs.withColumn("rate", rate)).select(
        "doc",
        "doc.doc_id",
        "n_rows",
        "n_tokens",
        element_at(lit(domains), argmax_position).alias("domain"),
        "posteriors",
        "rate",
        floor(col("rate") + deterministic_uniform(col("doc"), lit(seed))).alias(
            "copies"
        ),
    )
    return Mixture(
        rates, dict(zip(domains, targets)), dict(zip(domains, expected)), converged
    )


def compute_domain_posteriors(
    docs: DataFrame, labels: DataFrame, rows_per_domain: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted domains and each distinct document's ``doc``, ``n_rows``, ``n_tokens`` and ``posteriors``.

    Words are far from independent, so the log-likelihood of n words is divided by sqrt(n). Without this damping,
    every posterior would saturate at 0 or 1.
    """
    sample, counts = sample_training_data(docs, labels, rows_per_domain)
    counts = counts or {UNLABELLED: 1}
    tokens = select_keyed_text(docs).select(
        "doc.*", posexplode_outer(_tokenize()).alias("position", "token")
    )
    scored_tokens = tokens.withColumn("feature", _hash_token()).join(
        _compute_log_likelihoods(sample, list(counts)), "feature", "left"
    )
    doc_totals = scored_tokens.groupBy("doc_id", "digest").agg(
        count_if(nvl("position", lit(0)) == 0).alias("n_rows"),
        nvl(F.max("position") + 1, lit(0)).cast("long").alias("n_tokens"),
        array(*[F.sum(col("log_likelihoods")[i]) for i in range(len(counts))]).alias(
            "evidence"
        ),
    )
    damping = col("n_rows") * sqrt(greatest("n_tokens", lit(1)))
    logits = [
        math.log(n) + nvl(col("evidence")[i], lit(0.0)) / damping
        for i, n in enumerate(counts.values())
    ]
    scored_docs = doc_totals.withColumn("logits", evaluate_once(array(*logits)))
    key = struct("doc_id", "digest").alias("doc")
    return list(counts), scored_docs.select(
        key, "n_rows", "n_tokens", softmax(col("logits")).alias("posteriors")
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(r"\S+"), 0)


def _hash_token() -> Column:
    return when(col("token").isNotNull(), pmod(xxhash64("token"), lit(NUM_FEATURES)))


def _compute_log_likelihoods(sample: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Compute the smoothed per-domain ``log_likelihoods`` of each ``feature`` in the labelled texts."""
    tokens_by_feature = sample.select(
        "label", explode(_tokenize()).alias("token")
    ).groupBy(_hash_token().alias("feature"))
    counts = materialize_to_parquet(
        tokens_by_feature.agg(
            array(*[count_if(col("label") == domain) for domain in domains]).alias("n")
        )
    )
    totals = counts.agg(*[F.sum(col("n")[i]) for i in range(len(domains))]).first()
    probs = [col("n")[i] / (total or 1) for i, total in enumerate(totals)]
    log_likelihoods = [
        log((1 - SMOOTHING) * prob + SMOOTHING * col("pooled")) for prob in probs
    ]
    pooled = counts.withColumn("pooled", sum(probs) / len(probs))
    return broadcast(
        pooled.select("feature", array(*log_likelihoods).alias("log_likelihoods"))
    )


def _compute_expected_totals(scored_docs: DataFrame, n_domains: int) -> list[float]:
    expected_tokens = scored_docs.select(
        "posteriors",
        evaluate_once(col("rate") * col("n_rows") * col("n_tokens")).alias("tokens"),
    )
    totals = expected_tokens.agg(
        *[F.sum(col("tokens") * col("posteriors")[i]) for i in range(n_domains)]
    ).first()
    return [total or 0.0 for total in totals]


def _optimize_rates(
    scored_docs: DataFrame,
    targets: list[float],
    corpus_totals: list[float],
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float], bool]:
    """Minimize sum((expected - targets)^2 / corpus_totals) by projected gradient descent with Nesterov momentum.

    Dividing each rate's step by its document's token count bounds the curvature by 1, so a step size of 1 is safe.
    Returns the documents with their rates, the expected totals, and whether those totals converged.
    """
    prev_expected = expected = corpus_totals
    rate = col("rate")
    for step in range(1, max_steps + 1):
        momentum = (step - 1) / (step + 2)
        lookahead = [
            curr + momentum * (curr - prev)
            for curr, prev in zip(expected, prev_expected)
        ]
        scaled_residuals = [
            (target - total) / available if available else 0.0
            for target, total, available in zip(targets, lookahead, corpus_totals)
        ]
        gradient_step = sum(
            col("posteriors")[i] * residual
            for i, residual in enumerate(scaled_residuals)
        )
        updated_rate = greatest(
            rate + momentum * (rate - col("previous")) + gradient_step, lit(0.0)
        )
        scored_docs = scored_docs.withColumns(
            {"rate": least(updated_rate, lit(max_rate)), "previous": rate}
        )
        scored_docs = (
            scored_docs
            if step % _STEPS_PER_TABLE
            else materialize_to_parquet(scored_docs)
        )
        prev_expected, expected = expected, _compute_expected_totals(
            scored_docs, len(corpus_totals)
        )
        if (
            max(math.dist(expected, prev_expected), math.dist(expected, lookahead))
            <= abs_tolerance
        ):
            return scored_docs, expected, True
    return scored_docs, expected, False

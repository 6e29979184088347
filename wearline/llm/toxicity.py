"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning 2012).

Spark computes each n-gram's document frequency in the toxic and clean classes. The most discriminative n-grams become
features: their length-normalized count in a text times their log-count ratio. MLlib fits a logistic regression on
them. Ratios and coefficients are then combined into one weight per n-gram, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wearline.llm.batches import CharNGramHasher, chunks
from wearline.llm.corpus import sample_training_data, text_or_empty
from wearline.session import get_num_partitions, materialize_to_parquet

# Limit the feature count by the number of toxic examples, since a small sample supports few features.
FEATURES_PER_TOXIC_TEXT = 16
MAX_FEATURES = 1 << 14

_ORDERS, _BITS = range(3, 7), 22
# Additive smoothing for each n-gram's document frequency, split between the classes in proportion to their size.
_PRIOR_PSEUDOCOUNT = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the selected n-gram hash buckets, and the intercept (the log odds of a text with none of them)."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 5_000,
    penalty: float = 3e-4,
    max_iterations: int = 60,
) -> ToxicityModel:
    """Train on at most ``rows_per_class`` documents per class, with balanced class weights.

    ``labels`` has ``doc_id`` and ``toxic``; values other than 0 and 1 are ignored. ``penalty`` is the L2 penalty
    relative to the summed loss. Unless both classes have a text with letters, the model scores every text as the
    smoothed fraction of toxic labels, which is below 0.5 if there are no labels.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).where("label IN (0, 1)")
    sample = sample_training_data(docs, valid_labels, rows_per_class)[0]
    sample = materialize_to_parquet(
        sample.repartition(get_num_partitions(docs.sparkSession, 2 * rows_per_class))
    )
    n_clean, n_toxic = sample.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    hasher = CharNGramHasher(_ORDERS, _BITS)
    buckets, ratios = _compute_log_count_ratios(
        sample, hasher, min(MAX_FEATURES, FEATURES_PER_TOXIC_TEXT * n_toxic)
    )
    if not len(buckets):
        return ToxicityModel(
            buckets, ratios, float(np.log((n_toxic + 1) / (n_clean + 2)))
        )

    class_weight = when(col("label") == 1, n_clean / n_toxic).otherwise(1.0)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / (n_clean + n_toxic),
        standardization=False,
        maxIter=max_iterations,
    )
    model = estimator.fit(
        materialize_to_parquet(
            _build_scaled_features(sample, hasher, buckets, ratios)
        ).withColumn("weight", class_weight)
    )
    return ToxicityModel(
        buckets, ratios * model.coefficients.toArray(), model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row by its text, returning ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5).

    Texts without letters, including nulls, are scored from the intercept alone. Rows with null or duplicate ids are
    still scored. Other columns are ignored, and empty input gives an empty result.
    """
    hasher = CharNGramHasher(_ORDERS, _BITS)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(model.buckets)
        weights = np.append(model.weights, 0.0)
        for chunk in chunks(batches):
            weight_sums, ngram_counts = np.zeros((2, len(chunk)))
            for rows, buckets in hasher(chunk["text"]):
                weight_sums += np.bincount(
                    rows, weights[feature_index[buckets]], len(chunk)
                )
                ngram_counts += np.diff(rows.searchsorted(np.arange(len(chunk) + 1)))
            scores = np.exp(
                -np.logaddexp(
                    0,
                    -(
                        model.intercept
                        + weight_sums / _length_normalization(ngram_counts)
                    ),
                )
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    texts = docs.select(col("doc_id").cast("long"), text_or_empty(docs).alias("text"))
    scored = texts.mapInArrow(score_batches, "doc_id long, score double")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _length_normalization(ngram_counts: np.ndarray) -> np.ndarray:
    """Return a divisor between square-root and linear in length: equal density is stronger evidence in a longer text."""
    return (ngram_counts + 100) ** 0.75


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its index in ``buckets``, or to ``len(buckets)`` if it is absent."""
    feature_index = np.full(1 << _BITS, len(buckets), np.min_scalar_type(len(buckets)))
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _count_ngrams(
    texts: pa.Array, hasher: CharNGramHasher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, bucket and count of each distinct hashed n-gram per text, sorted by row and bucket."""
    partial_counts = [
        np.unique(rows << _BITS | buckets, return_counts=True)
        for rows, buckets in hasher(texts)
    ]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys >> _BITS, keys & (1 << _BITS) - 1, np.bincount(inverse, counts)


def _compute_log_count_ratios(
    sample: DataFrame, hasher: CharNGramHasher, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by likelihood-ratio statistic and their log-count ratios, sorted by bucket."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 1 << _BITS), np.int32)
        for chunk in chunks(batches):
            rows, buckets, _ = _count_ngrams(chunk["text"], hasher)
            np.add.at(
                doc_freqs.ravel(),
                chunk["label"].to_numpy()[rows] << _BITS | buckets,
                np.int32(1),
            )
        seen = np.flatnonzero(doc_freqs.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": doc_freqs[0, seen], "toxic": doc_freqs[1, seen]}
        )

    counts = sample.mapInArrow(
        count_doc_freqs, "bucket long, clean int, toxic int"
    ).groupBy("bucket")
    counts = materialize_to_parquet(
        counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.empty(0, np.int64), np.empty(0)
    toxic_prior = total_toxic / (total_clean + total_toxic)
    clean = col("clean")
    toxic = col("toxic")
    ratio = log(toxic / toxic_prior + _PRIOR_PSEUDOCOUNT) - log(
        clean / (1 - toxic_prior) + _PRIOR_PSEUDOCOUNT
    )
    by_class = ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    statistic = sum(
        n * log(greatest(n, lit(1)) / (clean + toxic) / prior) for n, prior in by_class
    )
    top_features = (
        counts.orderBy(statistic.desc(), "bucket")
        .limit(n_features)
        .select("bucket", ratio.alias("ratio"))
    )
    top_features = top_features.toArrow().sort_by("bucket")
    return top_features["bucket"].to_numpy(), top_features["ratio"].to_numpy()


def _build_scaled_features(
    sample: DataFrame,
    hasher: CharNGramHasher,
    selected_buckets: np.ndarray,
    ratios: np.ndarray,
) -> DataFrame:
    """Return each text's ``label`` and sparse ``features`` vector."""
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(selected_buckets)
        for chunk in chunks(batches):
            rows, buckets, counts = _count_ngrams(chunk["text"], hasher)
            offsets = rows.searchsorted(np.arange(1, len(chunk)))
            vectors = []
            for features, row_counts in zip(
                np.split(feature_index[buckets], offsets), np.split(counts, offsets)
            ):
                mask = features < len(selected_buckets)
                values = (
                    row_counts[mask]
                    * ratios[features[mask]]
                    / _length_normalization(row_counts.sum())
                )
                vectors.append(
                    (0, len(selected_buckets), features[mask].astype(np.int32), values)
                )
            yield pa.record_batch(
                {"label": chunk["label"], "features": pa.array(vectors, vector_type)}
            )

    return sample.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )

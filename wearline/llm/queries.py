"""Queries that run the corpus operators on a table directory with production settings.

Each query takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wearline.llm.decontamination import flag_contaminated
from wearline.llm.language import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
    train_language_model,
)
from wearline.llm.licenses import scan_licenses
from wearline.llm.mixing import Mixture, fit_mixture
from wearline.llm.secret_scan import BASE_RULES, find_secrets
from wearline.llm.simhash import find_near_duplicates
from wearline.llm.suffix_dedup import remove_repeats
from wearline.llm.top_k import quantize_embeddings, top_inner_products
from wearline.llm.toxicity import score_toxicity, train_toxicity_model
from wearline.sources.tables import get_table_path

LOW_QUALITY = "low_quality"
# Target fraction of training tokens for high-quality text in each language and low-quality text in any language.
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.15, LOW_QUALITY: 0.04}

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def fit_training_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates to ``DOMAIN_WEIGHTS``.

    A labelled document's domain is its ``lang`` if ``quality`` is 1, or ``LOW_QUALITY`` if ``quality`` is 0.
    """
    labelled = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    return fit_mixture(
        docs, labelled.select("doc_id", domain.alias("label")), DOMAIN_WEIGHTS
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that the corpus matches ``DOMAIN_WEIGHTS``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_training_mixture(docs, labels).rates.drop("doc", "n_rows")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a hash of the base rule matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (``doc_id``) and page (``page_id``), using ``lang`` only for training."""
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    doc_evidence = extract_document_evidence(docs).withColumn("id", struct("id.doc_id"))
    page_evidence = extract_page_evidence(pages).withColumn(
        "id", struct(col("id").alias("page_id"))
    )
    predictions = identify_languages(
        doc_evidence.unionByName(page_evidence, allowMissingColumns=True),
        train_language_model(docs),
    )
    return predictions.select(
        "id.*", "language", "confidence", "text_language", "accepted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating 100-byte substrings, and a hash of the remaining text."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the ids are ``held_out`` of training to evaluate the classifier."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license name matches (``base``) and the combined labels of its names and notices.

    ``score`` is the highest notice containment, 0.5 if only a license name matches, and 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrase_score = when(size("places") > 0, 0.5).otherwise(0.0)
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), phrase_score).alias("score"),
    )

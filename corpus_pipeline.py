"""Pipeline that builds a training mixture from raw documents in five ``wearline.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and returns the
``documents`` columns; extra columns are dropped. The last stage adds ``copy``. Nulls are allowed in every column,
though the first stage filters out null texts. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from wearline.llm.decontamination import drop_contaminated
from wearline.llm.language import drop_unidentified, train_language_model
from wearline.llm.queries import read_corpus_table, fit_training_mixture
from wearline.llm.secret_scan import redact_secrets
from wearline.llm.simhash import drop_near_duplicates
from wearline.session import materialize_to_parquet

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or cannot be classified as one of the corpus's labeled languages."""
    return drop_unidentified(docs.select(COLUMNS), train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including identical rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=4, max_distance=4)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, including variants with different numbers, names or units."""
    return drop_contaminated(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping rows, recomputing ``n_chars`` where the text changes."""
    masked_df = redact_secrets(
        docs.select(*COLUMNS, xxhash64("text").alias("unmasked"))
    )
    n_chars = when(xxhash64("text") == col("unmasked"), col("n_chars")).otherwise(
        length("text")
    )
    return masked_df.withColumn("n_chars", n_chars).select(COLUMNS)


def resample_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents to the target domain weights, using the input token count as the budget."""
    return fit_training_mixture(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).sample(docs.select(COLUMNS))


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("secret_scan", mask_secrets),
    ("source_mixing", resample_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs

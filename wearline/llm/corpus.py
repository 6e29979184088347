"""Column expressions and joins shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    lit,
    row_number,
    shiftrightunsigned,
    size,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from wearline.session import materialize_to_parquet

# Narrow tables with at most this many rows are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 200_000
MAX_LABELS = 256


def text_or_empty(docs_df: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(docs_df["text"], lit(""))


def document_key(docs_df: DataFrame) -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        docs_df["doc_id"].cast("long").alias("doc_id"),
        xxhash64(text_or_empty(docs_df)).alias("digest"),
    )


def select_keyed_text(docs_df: DataFrame) -> DataFrame:
    """Select the document key as ``doc`` and a non-null ``text``."""
    return docs_df.select(
        document_key(docs_df).alias("doc"), text_or_empty(docs_df).alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Catalyst cannot inline and recompute it in later filters or lambdas."""
    return explode(array(value))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities with a numerically stable softmax."""
    exps = zip_with(
        logits,
        array_repeat(array_max(logits), size(logits)),
        lambda x, x_max: exp(x - x_max),
    )
    return zip_with(
        exps, array_repeat(array_sum(exps), size(logits)), lambda x, total: x / total
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` against the keys in the ``doc`` column of ``rejected_df``, preserving all columns."""
    keys_df = broadcast_if_small(materialize_to_parquet(rejected_df.select("doc")))
    return docs_df.join(keys_df, document_key(docs_df) == keys_df["doc"], "left_anti")


def with_group_aggregate(
    df: DataFrame, key: str, name: str, agg_expr: Column
) -> DataFrame:
    """Add ``agg_expr``, computed per ``key``, as column ``name``. A skew-safe alternative to a window aggregate."""
    return join_group_values(
        df,
        df.groupBy(key).agg(agg_expr.alias(name), F.count("*").alias("n_rows")),
        key,
        name,
    )


def join_group_values(
    df: DataFrame, groups: DataFrame, key: str, name: str
) -> DataFrame:
    """Join in column ``name`` from ``groups``, which must list each non-null ``key`` of ``df`` with its ``n_rows``.

    A small ``groups`` table is broadcast in full. Otherwise only the hot keys are broadcast and the rest use a
    shuffle join, in which the already matched rows are salted to avoid skew.
    """
    groups = materialize_to_parquet(groups.select(key, name, "n_rows"))
    n_groups, n_rows = groups.agg(F.count("*"), F.sum("n_rows")).first()
    if n_groups <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(groups.drop("n_rows")), key)
    hot_keys_df = groups.filter(col("n_rows") > n_rows / MAX_BROADCAST_ROWS).select(
        key, col(name).alias("of_large")
    )
    lookup_df = groups.select(
        key, xxhash64(key).alias("salt"), col(name).alias("of_small")
    )
    salt = when(col("of_large").isNull(), xxhash64(key)).otherwise(
        xxhash64(*df.columns)
    )
    joined_df = (
        df.join(broadcast(hot_keys_df), key, "left")
        .withColumn("salt", salt)
        .join(lookup_df, [key, "salt"], "left")
    )
    return joined_df.select(*df.columns, coalesce("of_large", "of_small").alias(name))


def sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, rows_per_label: int
) -> tuple[DataFrame, dict]:
    """Return a stratified sample of ``label`` and ``text``, and each label's count before sampling.

    ``labels_df`` has ``doc_id`` and ``label``; rows with a null in either are dropped. At most ``rows_per_label``
    documents per label are selected by a hash of their id, so the sample does not depend on partitioning.
    """
    valid_df = labels_df.select("doc_id", "label").dropna()
    label_counts = dict(sorted(valid_df.groupBy("label").count().take(MAX_LABELS + 1)))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels.")
    fraction = lit(1.0)
    for label, count in label_counts.items():
        fraction = when(col("label") == label, 2 * rows_per_label / count).otherwise(
            fraction
        )
    rand = deterministic_uniform(col("doc_id"), lit("training"))
    rank = row_number().over(Window.partitionBy("label").orderBy(rand, "doc_id"))
    sample_df = (
        valid_df.filter(rand < fraction)
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= rows_per_label)
    )
    texts_df = docs_df.select("doc_id", text_or_empty(docs_df).alias("text"))
    return (
        texts_df.join(broadcast(sample_df), "doc_id").select("label", "text"),
        label_counts,
    )


def deterministic_uniform(*seeds: Column) -> Column:
    """Hash ``seeds`` to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)

"""Suffix sorting with DC3, the difference cover modulo 3 (Kärkkäinen and Sanders 2003; Kulla and Sanders 2007).

1. Sort the triples starting at positions 1 and 2 modulo 3 (the *sample*) and use their ranks as lexicographic names.
2. If the names are not unique, recursively sort the suffixes of the string of names. This ranks the sample.
3. Merge in the non-sample suffixes. Advancing a non-sample and a sample suffix by one or two symbols puts both in
   the sample, where their ranks can be compared.

Suffixes only need to be sorted by their first ``depth`` symbols, so the recursion also stops once a name covers that
many. ``build_suffix_array`` sorts a string within a single task. ``compute_suffix_ranks`` runs the same steps as
distributed Spark sorts and handles strings of any length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    nvl,
    spark_partition_id,
    when,
)

from wearline.session import materialize_to_parquet
from wearline.sources.tables import create_small_dataframe


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a non-empty string of positive integers, sorted by the first ``depth`` symbols."""
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = max(int(padded.max()), n) + 2
    pairs = padded[:-1] * base + padded[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # The first half ends with a padded triple, so comparisons of names never cross into the second half.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = pairs[sample] * base + padded[sample + 2]
    order = np.argsort(triples)
    lex_names = np.empty_like(order)
    lex_names[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if depth > 3 and lex_names.max() < len(sample):
        order = build_suffix_array(lex_names, -(-depth // 3))
    sample = sample[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    mod1_keys = padded[:n] * base + rank[1 : n + 1]
    mod2_keys = pairs[:n] * base + rank[2 : n + 2]
    nonsample = 3 * np.argsort(mod1_keys[::3])
    insert_indices = np.sort(mod1_keys[1::3]).searchsorted(
        mod1_keys[nonsample]
    ) + np.sort(mod2_keys[2::3]).searchsorted(mod2_keys[nonsample])
    return np.insert(
        sample[sample < n], np.maximum.accumulate(insert_indices), nonsample
    )


def compute_suffix_ranks(symbols_df: DataFrame, n: int, depth: int) -> DataFrame:
    """Compute the 1-based suffix ``rank`` of every ``position`` in a string.

    ``symbols_df`` must be materialised, with one positive ``symbol`` per row and positions from 0 to ``n - 1``.
    Suffixes with the same first ``depth`` symbols may share a rank, and no other suffix ranks between them.
    """
    position = col("position")
    residue = col("position") % 3
    n_mod1 = (n + 2) // 3
    n_sample = (n + 2) // 3 + n // 3
    padded_df = symbols_df.unionByName(
        create_small_dataframe(
            symbols_df.sparkSession, [(n, 0)], "position long, symbol long"
        )
    )

    sample_index = expr("position div 3") + when(residue == 2, n_mod1).otherwise(0)
    triples_df = _with_next_two(padded_df, "symbol").filter(
        (residue != 0) & (sample_index < n_sample)
    )
    named_df = with_run_ids(triples_df, ["symbol", "position"], "symbol")
    reduced_df = materialize_to_parquet(
        named_df.select(sample_index.alias("position"), col("name").alias("symbol"))
    )
    if depth > 3 and reduced_df.agg(F.max("symbol")).first()[0] < n_sample:
        ranked_df = compute_suffix_ranks(reduced_df, n_sample, -(-depth // 3))
    else:
        ranked_df = with_running_totals(reduced_df, ["symbol", "position"], rank=lit(1))
    original_position = when(position < n_mod1, 3 * position + 1).otherwise(
        3 * (position - n_mod1) + 2
    )
    sample_df = ranked_df.select(
        original_position.alias("position"),
        (col("rank") - int(n % 3 == 1)).alias("rank"),
    )

    combined_df = symbols_df.unionByName(sample_df, allowMissingColumns=True)
    suffixes_df = materialize_to_parquet(
        _with_next_two(combined_df, "symbol", "rank").filter(position < n)
    )
    partial_ranks_df = _compute_partial_ranks(suffixes_df, 1).unionByName(
        _compute_partial_ranks(suffixes_df, 2)
    )
    return partial_ranks_df.groupBy("position").agg(F.sum("share").alias("rank"))


def _with_next_two(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each column with an array of its values at this position and the next two, filling gaps with 0."""
    shifted_df = df.withColumn("step", explode(lit([0, 1, 2]))).withColumn(
        "position", expr("position - step")
    )
    triples = [
        array(
            *[
                F.max(when(col("step") == step, nvl(name, lit(0))).otherwise(0))
                for step in range(3)
            ]
        )
        for name in columns
    ]
    return (
        shifted_df.filter("position >= 0")
        .groupBy("position")
        .agg(*[t.alias(c) for t, c in zip(triples, columns)])
    )


def _compute_partial_ranks(suffixes_df: DataFrame, residue: int) -> DataFrame:
    """Merge non-sample suffixes with the sample suffixes of one residue. A suffix's partial ranks sum to its rank."""
    is_nonsample = col("position") % 3 == 0
    sort_key = array_append(F.slice("symbol", 1, residue), col("rank")[residue])
    merged_df = suffixes_df.filter(
        is_nonsample | (col("position") % 3 == residue)
    ).withColumn("key", sort_key)
    counts_df = with_running_totals(
        merged_df,
        ["key", "position"],
        rest=is_nonsample.cast("int"),
        sampled=(~is_nonsample).cast("int"),
    )
    nonsample_rank = col("sampled") + (col("rest") if residue == 1 else 0)
    partial_rank = when(is_nonsample, nonsample_rank).otherwise(
        col("rank")[0] + col("rest")
    )
    return counts_df.select("position", partial_rank.alias("share"))


def _range_partition(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Range-partition rows and add the partition id as ``part``. Materialised, as a retry could change the bounds."""
    return materialize_to_parquet(
        df.repartitionByRange(*order_by).withColumn("part", spark_partition_id())
    )


def with_running_totals(
    df: DataFrame, order_by: list[str], **amounts: Column
) -> DataFrame:
    """Add running totals of integer ``amounts`` over a total ordering, collecting only one row per partition."""
    partitioned_df = _range_partition(df, order_by)
    partition_sums = sorted(
        partitioned_df.groupBy("part").agg(*map(F.sum, amounts.values())).collect()
    )
    prefix_sums = np.cumsum(
        [[0] * len(amounts), *(row[1:] for row in partition_sums)], axis=0
    ).tolist()
    partition_offsets = [
        (row.part, offsets) for row, offsets in zip(partition_sums, prefix_sums)
    ]
    joined_df = partitioned_df.join(
        broadcast(
            create_small_dataframe(
                df.sparkSession, partition_offsets, "part int, before array<long>"
            )
        ),
        "part",
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col("before")[i] + F.sum(amount).over(window)
        for i, (name, amount) in enumerate(amounts.items())
    }
    return joined_df.withColumns(totals).drop("part", "before")


def with_run_ids(df: DataFrame, order_by: list[str], value_col: str) -> DataFrame:
    """Add a 1-based run id, ``name``, that increments whenever ``value_col`` differs from the previous row."""
    window = Window.partitionBy("part").orderBy(*order_by)
    changes_df = _range_partition(df, order_by).withColumn(
        "name", ~col(value_col).eqNullSafe(lag(value_col).over(window))
    )
    local_ids_df = changes_df.withColumn("name", count_if("name").over(window))
    bounds_df = local_ids_df.groupBy("part").agg(
        F.max("name"), min_by(value_col, "name"), max_by(value_col, "name")
    )
    partition_offsets = []
    offset = 0
    previous_value = None
    for partition_id, n_runs, first_value, last_value in sorted(bounds_df.collect()):
        offset -= first_value == previous_value
        partition_offsets.append((partition_id, offset))
        offset = offset + n_runs
        previous_value = last_value
    joined_df = local_ids_df.join(
        broadcast(
            create_small_dataframe(
                df.sparkSession, partition_offsets, "part int, before long"
            )
        ),
        "part",
    )
    return joined_df.withColumn("name", col("before") + col("name")).drop(
        "part", "before"
    )

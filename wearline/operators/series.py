"""Skew-aware windows and joins over ordered series of any length.

A plain window or join on a machine id sends all of that machine's rows to one task, and one machine can account for
a large share of a log. ``Series`` splits long series into consecutive chunks and keeps windows, row numbers and
joins exact across chunk boundaries. When no series is long, each method falls back to the plain Spark operation.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from wearline.functions.numeric import quote_identifier
from wearline.schema import MACHINE, READ_AT, READING_ID
from wearline.session import get_num_partitions, get_setting

# A series is long (skewed) if its row count exceeds the average rows per task or this limit.
MAX_TASK_ROWS = 4_000_000
CHUNKS_PER_TASK = 4
# Boundaries are embedded in the query plan, so the chunk size grows to keep their count within this limit.
# Windows and joins stream these larger chunks.
MAX_CUTS = 200_000
SAMPLES_PER_CHUNK = 32

Batches = Iterator[pa.RecordBatch]
WindowKernel = Callable[[pa.RecordBatch, np.ndarray], Iterable[np.ndarray]]

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_boundary_id_counter = itertools.count()


def time_order() -> list[Column | str]:
    """Return sort keys that order by reading timestamp, with nulls last and ties broken by arrival order."""
    return [isnull(READ_AT), READ_AT, READING_ID]


def _build_in_predicate(expression: str, values: Sequence[int]) -> str:
    return (
        f"{expression} IN ({', '.join(f'{value}L' for value in values)})"
        if values
        else "false"
    )


@dataclass(frozen=True, eq=False)
class ChunkBoundaries:
    """Chunk boundaries for long series, stored as a constant sorted array of (key hash, sort values) points.

    A row's chunk id is the number of boundaries at or before its ``point``, or 0 if its series is not long.
    """

    points: Column
    count: int
    key: Column
    point: Column
    is_long: Column
    column: str

    @classmethod
    def sampled(
        cls, df: DataFrame, series: Series, chunk_size: int
    ) -> ChunkBoundaries | None:
        """Estimate a boundary about every ``chunk_size`` rows of a series by sampling a few rows per chunk."""
        key_hash = f"xxhash64({', '.join(map(quote_identifier, series.keys))})"
        sort_keys = (
            F.col(col) if isinstance(col, str) else col for col in series.order
        )
        point = struct(
            expr(f"{key_hash} AS key"),
            *(col.alias(f"place_{i}") for i, col in enumerate(sort_keys)),
        )
        stride = min(SAMPLES_PER_CHUNK, chunk_size)
        id_columns = [
            quote_identifier(name)
            for name in series.keys
            if isinstance(df.schema[name].dataType, IntegralType)
        ]
        points_df = df.select(
            point.alias("point"),
            expr(f"CAST(array({', '.join(id_columns)}) AS array<long>) AS ids"),
        )
        count, skewed_hashes, points_json, *skewed_ids = (
            points_df.sample(fraction=stride / chunk_size, seed=1)
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY point.key ORDER BY point) AS rank"
            )
            .where(f"rank % {stride} = 0")
            .agg(
                F.count("*"),
                collect_set("point.key"),
                to_json(collect_list("point"), _MICROSECOND_TIMESTAMP_OPTIONS),
                *(collect_set(F.col("ids")[i]) for i, _ in enumerate(id_columns)),
            )
            .first()
        )
        if not count:
            return None
        point_type = points_df.schema.toNullable()["point"].dataType
        points = sort_array(
            from_json(
                lit(points_json), ArrayType(point_type), _MICROSECOND_TIMESTAMP_OPTIONS
            )
        )
        # The hash predicate implies the id filters, but only the id filters can be pushed down to skip row groups.
        id_filters = [
            f"({name} IS NULL OR {_build_in_predicate(name, values)})"
            for name, values in zip(id_columns, skewed_ids)
        ]
        is_long = expr(
            " AND ".join([*id_filters, _build_in_predicate(key_hash, skewed_hashes)])
        )
        return cls(
            points,
            count,
            expr(key_hash),
            point.cast(point_type),
            is_long,
            f"_piece_{next(_boundary_id_counter)}",
        )

    @cached_property
    def piece(self) -> Column:
        """The row's chunk id."""
        return self._count(self.point, lambda boundary, point: boundary <= point)

    @cached_property
    def first_piece(self) -> Column:
        """The first chunk id of the row's series, computed from the key columns alone."""
        return self._count(self.key, lambda boundary, key: boundary["key"] < key)

    @cached_property
    def last_piece(self) -> Column:
        """The last chunk id of the row's series."""
        return self._count(self.key, lambda boundary, key: boundary["key"] <= key)

    def _count(
        self, search_key: Column, precedes: Callable[[Column, Column], Column]
    ) -> Column:
        """Count the boundaries preceding ``search_key`` by binary search. Rows of short series skip the search."""
        steps = lit([1 << bit for bit in reversed(range(self.count.bit_length()))])

        def binary_search(value: Column) -> Column:
            def advance(count: Column, step: Column) -> Column:
                return when(
                    precedes(get(self.points, count + step - 1), value), count + step
                ).otherwise(count)

            return F.aggregate(steps, lit(0), advance)

        return coalesce(
            when(self.is_long, F.transform(array(search_key), binary_search)[0]), lit(0)
        )


def _apply_window_kernel(
    columns: list[str],
    group: list[str],
    lookback: int,
    names: list[str],
    kernel: WindowKernel,
    batches: Batches,
) -> Batches:
    overlap = None
    for batch in filter(len, batches):
        current = batch.rename_columns(columns)
        padded = current if overlap is None else pa.concat_batches([overlap, current])
        position = np.arange(len(padded))
        keys = np.stack(
            [
                padded[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
                for key in group
            ]
        )
        group_offset = position - np.maximum.accumulate(
            position * np.diff(keys, prepend=0).any(axis=0)
        )
        outputs = [
            pa.array(values[-len(current) :], from_pandas=True)
            for values in kernel(padded, group_offset)
        ]
        yield pa.RecordBatch.from_arrays(
            [*current.columns, *outputs], [*columns, *names]
        )
        overlap = padded.slice(max(len(padded) - lookback, 0))


@dataclass(frozen=True, eq=False)
class Series:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``, which must be a total ordering.

    Results do not depend on the chunk boundaries in ``cuts``, so boundaries computed for one table can be reused
    for any table derived from it. ``tasks`` is the partition count for Python stages, which adaptive query execution
    (AQE) would size by bytes rather than compute cost. When chunks are too large to load into memory, ``cogroup``
    splits each into ``slices`` buckets.
    """

    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    cuts: ChunkBoundaries | None = None
    tasks: int | None = None
    slices: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (MACHINE,),
        order: Sequence[Column | str] = (READING_ID,),
    ) -> Series:
        """Count rows per series, scanning only the key columns, then compute chunk boundaries for long series."""
        spark = df.sparkSession
        total_rows, max_series_rows = (
            df.groupBy(*keys).count().selectExpr("sum(count)", "max(count)").first()
        )
        series = cls(
            tuple(keys), tuple(order), tasks=get_num_partitions(spark, total_rows or 0)
        )
        rows_per_task = min((total_rows or 0) // series.tasks, MAX_TASK_ROWS)
        skew_threshold = max(rows_per_task, get_setting(spark, "minLongRows"))
        if not total_rows or max_series_rows <= skew_threshold:
            return series
        target_size = max(skew_threshold // CHUNKS_PER_TASK, 1)
        chunk_size = max(target_size, total_rows // MAX_CUTS)
        return replace(
            series,
            cuts=ChunkBoundaries.sampled(df, series, chunk_size),
            slices=-(-chunk_size // target_size),
        )

    def pinned(self, df: DataFrame) -> DataFrame:
        """Add the chunk id as a temporary column so that downstream joins and windows share one shuffle."""
        if not self.cuts or self.cuts.column in df.columns:
            return df
        return df.withColumn(self.cuts.column, self.cuts.piece)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by series and chunk before a fan-out join, so its output needs no shuffle for a later window."""
        # AQE would size the partitions for the pre-join rows, causing the sort of the larger join output to spill.
        return self.pinned(df).repartition(
            self.tasks or get_num_partitions(df.sparkSession), *self._group
        )

    def separately(
        self, df: DataFrame, transform: Callable[[DataFrame, Series], DataFrame]
    ) -> DataFrame:
        """Apply a chain of window steps to short and long series separately, so the short ones share one shuffle."""
        if not self.cuts:
            return transform(df, self)
        short_df = transform(df.where(~self.cuts.is_long), replace(self, cuts=None))
        return short_df.unionByName(
            self._like(df, transform(self.pinned(df.where(self.cuts.is_long)), self))
        )

    def windowed(
        self,
        df: DataFrame,
        lookback: int,
        columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window ``columns`` that read at most ``lookback`` rows before the current one.

        Each chunk is padded with that many overlap rows from preceding chunks, which are dropped afterwards.
        """
        return self._unpadded(
            df, self._padded(df, lookback).withColumns(columns(self._window()))
        )

    def swept(
        self, df: DataFrame, lookback: int, names: Sequence[str], kernel: WindowKernel
    ) -> DataFrame:
        """Like ``windowed``, but compute double columns with NumPy over sorted Arrow batches.

        ``kernel`` receives a batch prefixed with ``lookback`` overlap rows and, for each row, the number of preceding
        rows of the same series in that batch. It returns an array for each of ``names``, with NaN for null.
        """
        padded_df = self._padded(df, lookback)
        sorted_df = padded_df.repartition(
            self.tasks or get_num_partitions(df.sparkSession), *self._group
        )
        sorted_df = sorted_df.sortWithinPartitions(*self._group, *self.order)
        schema = StructType(
            [
                *padded_df.schema.toNullable(),
                *(StructField(name, DoubleType()) for name in names),
            ]
        )
        map_batches = partial(
            _apply_window_kernel,
            padded_df.columns,
            self._group,
            lookback,
            list(names),
            kernel,
        )
        # Use positional column names because sensor names containing dots break when passed to Python.
        renamed_df = sorted_df.toDF(
            *(f"_{index}" for index, _ in enumerate(padded_df.columns))
        )
        return self._unpadded(df, renamed_df.mapInArrow(map_batches, schema))

    def numbered(self, df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Add a one-based ``row_no`` and the series row count as ``series_rows``.

        ``within`` lists extra low-cardinality partition columns, such as agent. Each group is numbered separately.
        """
        group = [*self._group, *within]
        chunked_df = self.pinned(df)
        numbered_df = chunked_df.withColumns(
            {
                "row_no": row_number().over(self._window(within)).cast("bigint"),
                "series_rows": F.count("*").over(Window.partitionBy(*group)),
            }
        )
        if not self.cuts:
            return numbered_df
        series_window = Window.partitionBy(*self.keys, *within)
        offsets = (
            chunked_df.where(self.cuts.is_long)
            .groupBy(*group)
            .count()
            .select(
                *group,
                (
                    F.sum("count").over(series_window.orderBy(self.cuts.column))
                    - F.col("count")
                ).alias("_before"),
                F.sum("count").over(series_window).alias("_total"),
            )
        )
        # Safe to broadcast: only long series have offsets, at most two rows per boundary for each ``within`` value.
        return numbered_df.join(broadcast(offsets), group, "left").selectExpr(
            *map(quote_identifier, df.columns),
            "row_no + coalesce(_before, 0) AS row_no",
            "coalesce(_total, series_rows) AS series_rows",
        )

    def last_rows(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Return the last ``n_rows`` rows of each series. Spark discards nearly all others before the shuffle."""
        return self._last_rows(df, self.keys, n_rows)

    def with_aggregate(self, df: DataFrame, name: str, aggregate: Column) -> DataFrame:
        """Add a column ``name`` with ``aggregate`` computed over each row's entire series."""
        if not self.cuts:
            return df.withColumn(name, aggregate.over(Window.partitionBy(*self.keys)))
        joined_df = self.join(df, df.groupBy(*self.keys).agg(aggregate.alias(name)))
        return joined_df.select(*map(quote_identifier, [*df.columns, name]))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join a table with a few rows per series, salting long series by chunk id. Spark picks the join strategy."""
        return self._like(
            df,
            self.pinned(df).join(
                self._copied(df, lookup_df), [*self._group, *also_on], how
            ),
        )

    def cogroup(
        self, df: DataFrame, lookup_df: DataFrame, tasks: int | None = None
    ) -> PandasCogroupedOps:
        """Cogroup each chunk of ``df`` with the ``lookup_df`` rows for its series, for compute-heavy Python work."""
        tasks = tasks or self.tasks or get_num_partitions(df.sparkSession)
        # toDF assigns new attribute ids, avoiding ambiguous columns when ``lookup_df`` is derived from ``df``.
        df, lookup_df, group = (
            self.pinned(df),
            self._copied(df, lookup_df.toDF(*lookup_df.columns)),
            self._group,
        )
        if self.slices > 1:
            df = df.withColumn("_share", pmod(F.hash(*self.order), lit(self.slices)))
            lookup_df = lookup_df.withColumn(
                "_share", expr(f"explode(sequence(0, {self.slices - 1}))")
            )
            group = [*group, "_share"]
        left, right = (
            table.repartition(tasks, *group).groupBy(*group)
            for table in (df, lookup_df)
        )
        return left.cogroup(right)

    @property
    def _group(self) -> list[str]:
        return [*self.keys, self.cuts.column] if self.cuts else list(self.keys)

    def _window(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self._group, *within).orderBy(*self.order)

    def _like(self, df: DataFrame, result_df: DataFrame) -> DataFrame:
        """Drop the chunk id column from ``result_df`` unless ``df`` already had it."""
        return (
            result_df.drop(self.cuts.column)
            if self.cuts and self.cuts.column not in df.columns
            else result_df
        )

    def _copied(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if not self.cuts:
            return lookup_df
        # Cast the keys to matching types because the hash that identifies long series is type-dependent.
        lookup_df = lookup_df.withColumns(
            {key: F.col(key).cast(df.schema[key].dataType) for key in self.keys}
        )
        return lookup_df.withColumn(
            self.cuts.column,
            explode(sequence(self.cuts.first_piece, self.cuts.last_piece)),
        )

    def _last_rows(self, df: DataFrame, group: Sequence[str], n_rows: int) -> DataFrame:
        reverse_row_no = row_number().over(
            Window.partitionBy(*group).orderBy(*map(desc, self.order))
        )
        return (
            df.withColumn("_from_end", reverse_row_no)
            .where(f"_from_end <= {n_rows:d}")
            .drop("_from_end")
        )

    def _padded(self, df: DataFrame, lookback: int) -> DataFrame:
        """Replicate each chunk's trailing rows into every later chunk whose window frames include them.

        Filters can leave a chunk short or empty, so a row may be needed beyond the next chunk, up to the
        chunk containing the row ``lookback`` positions after it.
        """
        if not self.cuts:
            return df
        chunked_df = self.pinned(df)
        chunk_col = self.cuts.column
        lead_chunk_id = lead(chunk_col, lookback).over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        overlap_df = (
            self._last_rows(chunked_df.where(self.cuts.is_long), self._group, lookback)
            .withColumn("_reach", coalesce(lead_chunk_id, self.cuts.last_piece))
            .withColumn(
                chunk_col,
                expr(
                    f"explode(if(_reach > {chunk_col}, sequence({chunk_col} + 1, _reach), NULL))"
                ),
            )
        )
        return chunked_df.unionByName(overlap_df, allowMissingColumns=True)

    def _unpadded(self, df: DataFrame, result_df: DataFrame) -> DataFrame:
        return (
            self._like(df, result_df.where("_reach IS NULL").drop("_reach"))
            if self.cuts
            else result_df
        )

"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wearline.sources.tables import create_small_dataframe

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "doc row spans words block bit key start label score rate copies fingerprint content id".split()


def generate_text(
    n_words: int, seed: object, syllables: str = "ka lo mi nu pe ra si to vu wé"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id long, text string")
    )


def make_edge_case_rows(first_id: int = 900) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, a null id, a duplicate row, and an id with two texts."""
    texts = [
        None,
        "",
        " \n\t ",
        generate_text(40_000, "long"),
        "😀 " + generate_text(30, "emoji"),
    ]
    duplicate_row = (first_id + 10, generate_text(40, "repeated"))
    shared_id = first_id + 11
    id_edge_cases = [
        (None, generate_text(40, "no id")),
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text(40, "a")),
        (shared_id, generate_text(40, "b")),
    ]
    return [*enumerate(texts, first_id), *id_edge_cases]


def sort_rows(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)

"""Detect benchmark contamination in documents, including copies with altered numbers, names or units.

A text's *template* is its lowercased words with a typed placeholder for every number, unit and capitalised name.
Word n-grams from documents and benchmark items are joined on hashes of their templates, and also of their plain
words, which catches copies in any casing. The n-grams that align a document with an item bind each of the item's slot
values to a value in the document. An altered n-gram counts as a match only if those bindings are consistent: each
value always has the same replacement, and distinct names remain distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from wearline.llm.corpus import (
    broadcast_if_small,
    select_keyed_text,
    evaluate_once,
    exclude_documents,
)
from wearline.session import materialize_to_parquet

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
# Numbers that are commonly spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeters centimetres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonnes
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ dollar dollars cent cents euro euros yen % percent ° degree degrees
""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,6}|[$€£¥%°]"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.8,
    min_item_words: int = 4,
) -> DataFrame:
    """Return one row per document and ``benchmark_df`` item (``item_id``, ``text``) that contaminates it.

    An item contaminates a document if matching n-grams cover at least ``min_words`` of its words or, for short items,
    a ``min_coverage`` fraction of them. Items shorter than ``window`` must match in full. Items with fewer than
    ``min_item_words`` words, including null texts, are ignored. An n-gram that is more than half placeholders must
    match verbatim.

    Returns ``doc`` (the key), ``doc_id``, ``item_id``, ``n_words`` (covered), ``coverage`` and ``reparameterised``.
    """
    items_df = _normalize_texts(
        select_keyed_text(
            benchmark_df.select(col("item_id").alias("doc_id"), "text")
        ).distinct()
    )
    items_df = items_df.withColumn("width", least(size("words"), lit(window))).filter(
        size("words") >= min_item_words
    )
    n_slots = size(F.filter("template", lambda word: word.isin(NUMBER, UNIT, NAME)))
    index_df = _explode_word_windows(items_df).withColumn(
        "is_distinctive", 2 * n_slots <= col("width")
    )
    index_df = index_df.filter(
        col("is_distinctive") | (col("key") == xxhash64("words"))
    ).distinct()
    index_df = materialize_to_parquet(
        index_df.select("key", struct(*index_df.drop("key").columns).alias("item"))
    )

    widths = sorted(
        row.width for row in index_df.select("item.width").distinct().collect()
    ) or [window]
    doc_ngrams_df = _explode_word_windows(
        _normalize_texts(select_keyed_text(docs_df)).withColumn(
            "width", explode(lit(widths))
        )
    )
    is_verbatim = col("words") == col("item.words")
    matches_df = doc_ngrams_df.join(broadcast_if_small(index_df), "key")
    matches_df = matches_df.filter(
        is_verbatim
        | (col("item.is_distinctive") & (col("template") == col("item.template")))
    )

    covered_df = _find_covered_words(matches_df.withColumn("verbatim", is_verbatim))
    pairs_df = covered_df.groupBy("doc", "item", "n_item_words").agg(
        count("*").alias("n_words"), (~bool_and("verbatim")).alias("reparameterised")
    )
    coverage = col("n_words") / col("n_item_words")
    return pairs_df.filter(
        (col("n_words") >= min_words) | (coverage >= min_coverage)
    ).select(
        "doc",
        "doc.doc_id",
        col("item.doc_id").alias("item_id"),
        "n_words",
        coverage.alias("coverage"),
        "reparameterised",
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **settings: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage item, if any, for each row.

    Ties go to the lowest ``item_id``. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    Rows with a null or duplicate id are each evaluated on their own text, duplicate items count once, and extra
    columns in either input are ignored.
    """
    matches_by_doc = find_contamination(docs_df, benchmark_df, **settings).groupBy(
        "doc"
    )
    best_match = F.min(
        struct(-col("coverage"), "item_id", "coverage", "reparameterised")
    ).alias("best")
    flagged_df = (
        select_keyed_text(docs_df)
        .select("doc")
        .join(
            matches_by_doc.agg(count("*").alias("n_items"), best_match), "doc", "left"
        )
    )
    return flagged_df.select(
        "doc.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **settings: float
) -> DataFrame:
    """Drop documents contaminated by any benchmark item, preserving all columns."""
    return exclude_documents(
        docs_df, find_contamination(docs_df, benchmark_df, **settings)
    )


def _normalize_texts(texts_df: DataFrame) -> DataFrame:
    """Tokenise each text and return its ``doc`` key, lowercased ``words`` and word-aligned ``template``."""

    def mask_token(token: Column, word: Column) -> Column:
        is_number = F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS)
        is_name = (token != word) & (token != upper(token))
        return (
            when(is_number, NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    tokens_df = texts_df.select(
        "doc",
        evaluate_once(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)).alias(
            "tokens"
        ),
    )
    words_df = tokens_df.withColumn(
        "words", evaluate_once(transform("tokens", lambda token: lower(token)))
    )
    return words_df.select(
        "doc",
        "words",
        evaluate_once(zip_with("tokens", "words", mask_token)).alias("template"),
    )


def _explode_word_windows(texts_df: DataFrame) -> DataFrame:
    """Emit each ``width``-word n-gram with its ``position`` twice, with the word and template hashes as ``key``."""
    n_words, width = size("words"), col("width")
    starts = when(n_words >= width, sequence(lit(1), n_words - width + 1))
    slice_cols = [
        F.slice(name, col("position"), width).alias(name)
        for name in ("words", "template")
    ]
    ngrams_df = texts_df.withColumn("position", explode(starts))
    ngrams_df = ngrams_df.select(
        "doc", "width", "position", n_words.alias("n_words"), *slice_cols
    )
    return ngrams_df.withColumn(
        "key", explode(array(xxhash64("words"), xxhash64("template")))
    )


def _find_covered_words(matches_df: DataFrame) -> DataFrame:
    """Return each item word position covered by a valid match, and whether any such match is ``verbatim``."""
    aligned_words = arrays_zip(
        col("item.template").alias("slot"), col("item.words").alias("old"), col("words")
    )
    slot_bindings = F.filter(
        aligned_words, lambda binding: binding["slot"].isin(NUMBER, UNIT, NAME)
    )
    alignments_df = matches_df.groupBy(
        "doc",
        "width",
        col("item.doc").alias("item_key"),
        col("item.n_words").alias("n_item_words"),
        (col("position") - col("item.position")).alias("shift"),
    ).agg(
        collect_set(struct("item.position", "verbatim")).alias("windows"),
        array_distinct(flatten(collect_set(slot_bindings))).alias("bindings"),
    )
    bindings = col("bindings")
    name_bindings = F.filter(bindings, lambda binding: binding["slot"] == NAME)
    is_consistent = _all_distinct(bindings["old"]) & _all_distinct(
        name_bindings["words"]
    )
    valid_ngrams = when(is_consistent, col("windows")).otherwise(
        F.filter("windows", lambda window: window["verbatim"])
    )
    ngrams_df = alignments_df.select(
        "doc",
        col("item_key").alias("item"),
        "n_item_words",
        "width",
        inline(valid_ngrams),
    )
    words_df = ngrams_df.withColumn(
        "position", explode(expr("sequence(position, position + width - 1)"))
    )
    return words_df.groupBy("doc", "item", "n_item_words", "position").agg(
        bool_or("verbatim").alias("verbatim")
    )


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)

"""License notice detection using an exact set-similarity join of text blocks and templates (Xiao et al. 2008).

A block *contains* a template if the fraction of the template's distinct words found in the block meets a threshold.
Words are ordered by ascending corpus frequency. A block that contains a template must then share one of the
template's first few words (prefix filter), have enough template words in total (length filter), and have enough of
them remaining after the first shared word (positional filter). Only pairs that pass all three filters are verified.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from wearline.llm.corpus import ascii_lower, select_keyed_text, evaluate_once
from wearline.session import materialize_to_parquet

# License names mapped to labels. A name matches wherever its words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Standard license notice texts mapped to labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache",
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements": "apache",
    "under the GNU General Public License": "gpl",
    "under the GNU Lesser General Public License": "lgpl",
    "under the GNU Affero General Public License": "agpl",
    "under the GNU Free Documentation License": "gfdl",
    "under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under CC BY": "cc-by",
    "Creative Commons Attribution License": "cc-by",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 Public Domain Dedication": "cc0",
    "All rights reserved": "all-rights-reserved",
}
# Templates are embedded in the query plan as literals, so their total word count is capped.
MAX_TEMPLATE_WORDS = 50_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find license names and notices. ``templates`` and ``phrases`` both map text to a label.

    Words are runs of digits, ASCII letters (lowercased) and non-ASCII characters. Blocks are twice as long as the
    longest template and overlap by half, so a notice fits entirely within one block regardless of line wrapping.

    Returns ``doc_id``, ``n_words``, ``places`` (the zero-based ``word`` offset and ``label`` of each phrase match) and
    ``notices`` (each matched template ``label``, with its highest ``containment`` and the ``word`` offset of the
    earliest block with that score). Both arrays are sorted, and are empty if nothing matches or the text is null.
    There is one output row per input row, including rows with null or duplicate ids. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    tokenized_templates = [
        (_tokenize(text), label) for text, label in templates.items()
    ]
    sizes = [len(words) for words, _ in tokenized_templates]
    if (
        not 0 < threshold <= 1
        or not sizes
        or min(sizes) == 0
        or sum(sizes) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give a threshold in (0, 1] and non-empty templates of {MAX_TEMPLATE_WORDS} words at most."
        )
    vocabulary = sorted({word for words, _ in tokenized_templates for word in words})
    min_tokens = min(_min_overlap(words, threshold) for words, _ in tokenized_templates)

    words_col = regexp_extract_all(ascii_lower(col("text")), lit(_WORD_PATTERN), 0)
    tokenized_docs = select_keyed_text(docs).select(
        "doc", evaluate_once(words_col).alias("words")
    )
    tokenized_docs = materialize_to_parquet(
        tokenized_docs.select(
            "doc",
            F.size("words").cast("long").alias("n_words"),
            _find_phrase_matches(phrases).alias("places"),
            _build_token_blocks(vocabulary, max(sizes), min_tokens).alias("blocks"),
        )
    )
    matches = _containment_join(
        tokenized_docs.select("doc", inline("blocks")),
        tokenized_templates,
        vocabulary,
        threshold,
    )
    best_matches = matches.groupBy("doc", "label").agg(
        F.max("containment").alias("containment"),
        min_by("word", struct(-col("containment"), "word")).alias("word"),
    )
    notices = sort_array(collect_list(struct("label", "containment", "word"))).alias(
        "notices"
    )
    joined = tokenized_docs.join(
        best_matches.groupBy("doc").agg(notices), "doc", "left"
    )
    return joined.select(
        "doc.doc_id", "n_words", "places", coalesce("notices", array()).alias("notices")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _min_overlap(words: Sequence[str], threshold: float) -> int:
    return max(1, math.ceil(round(threshold * len(set(words)), 9)))


def _find_phrase_matches(phrases: Mapping[str, str]) -> Column:
    def match_phrase(words: list[str], label: str) -> Column:
        def match_at(word: Column, i: Column) -> Column:
            is_match = (word == words[0]) & (
                F.slice("words", i + 1, len(words)) == lit(words)
            )
            return when(
                is_match,
                struct(i.cast("long").alias("word"), lit(label).alias("label")),
            )

        matches = array_compact(transform("words", match_at))
        return when(array_contains("words", words[0]), matches).otherwise(array())

    empty_matches = array().cast("array<struct<word: long, label: string>>")
    return sort_array(
        concat(
            empty_matches,
            *[match_phrase(_tokenize(text), label) for text, label in phrases.items()],
        )
    )


def _build_token_blocks(
    vocabulary: Sequence[str], stride: int, min_tokens: int
) -> Column:
    """Build overlapping blocks, each with its start offset (``word``) and distinct template words (``tokens``).

    Blocks with fewer than ``min_tokens`` tokens cannot match any template and are dropped.
    """

    def build_block(start: Column) -> Column:
        tokens = F.filter(
            F.slice("words", start + 1, 2 * stride), lambda word: word.isin(vocabulary)
        )
        return struct(
            start.cast("long").alias("word"), array_distinct(tokens).alias("tokens")
        )

    starts = sequence(
        lit(0), greatest(F.size("words") - stride - 1, lit(0)), lit(stride)
    )
    return F.filter(
        transform(starts, build_block),
        lambda block: F.size(block["tokens"]) >= min_tokens,
    )


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[list[str], str]],
    vocabulary: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return ``doc``, ``word``, ``label`` and ``containment`` for each matching block-template pair.

    The result may contain duplicate pairs.
    """
    frequency = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rank = {
        word: i
        for i, word in enumerate(
            sorted(vocabulary, key=lambda word: frequency.get(word, 0))
        )
    }
    template_structs = [
        struct(
            lit(label).alias("label"),
            lit(sorted({rank[word] for word in words})).alias("template"),
            lit(_min_overlap(words, threshold)).alias("needed"),
        )
        for words, label in templates
    ]
    min_overlap = col("needed")
    min_tokens = min(_min_overlap(words, threshold) for words, _ in templates)
    prefixes = blocks.sparkSession.range(1).select(inline(array(*template_structs)))
    prefixes = prefixes.select(
        "*",
        explode(F.slice("template", 1, F.size("template") - min_overlap + 1)).alias(
            "token"
        ),
    )

    # Map lookups are linear scans, so put the most frequent words first.
    rank_map = create_map(
        *[lit(part) for entry in reversed(rank.items()) for part in entry]
    )
    ranked_blocks = blocks.select(
        "doc",
        "word",
        evaluate_once(sort_array(transform("tokens", lambda t: rank_map[t]))).alias(
            "block"
        ),
    )
    size = F.size("block")
    probes = ranked_blocks.select(
        "*",
        posexplode(F.slice("block", 1, size - min_tokens + 1)).alias(
            "position", "token"
        ),
    )
    candidate_pairs = probes.join(broadcast(prefixes), "token").filter(
        (size >= min_overlap) & (size - col("position") >= min_overlap)
    )
    overlap = F.size(array_intersect("block", "template"))
    containment = (overlap / F.size("template")).alias("containment")
    return candidate_pairs.filter(overlap >= min_overlap).select(
        "doc", "word", "label", containment
    )

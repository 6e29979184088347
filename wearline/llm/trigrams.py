"""A trigram inverted index, with translation of regular expressions into Boolean queries over it (Cox 2012).

Posting lists are split into bitmaps of 64 consecutive document ids. This keeps frequent trigrams from becoming hot
keys, and lets queries intersect and union the lists with bitwise operators.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    lower,
    map_from_entries,
    nvl,
    regexp_extract_all,
    shiftright,
    struct,
    try_element_at,
    xxhash64,
)

# A subpattern is expanded into exact strings as long as it matches at most this many distinct strings.
MAX_EXACT_STRINGS = 8

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """A conjunction or disjunction of trigrams and subqueries."""

    needs_all: bool
    terms: frozenset[str | TrigramQuery]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams in the query and its subqueries."""
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def over(self, postings: Column) -> Column:
        """Return the bitmap of documents that satisfy the query, given a map from trigram to bitmap."""
        bitmaps = [
            (
                nvl(try_element_at(postings, lit(term)), lit(0))
                if isinstance(term, str)
                else term.over(postings)
            )
            for term in self.terms
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    """Combine terms with AND, flattening nested conjunctions."""
    term_sets = (
        term.terms if isinstance(term, TrigramQuery) and term.needs_all else {term}
        for term in terms
    )
    return TrigramQuery(True, frozenset().union(*term_sets))


def any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine queries with OR. The result is ``MATCH_ALL`` if any alternative is."""
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery(False, alternatives)
        if len(alternatives) > 1
        else all_of(alternatives)
    )


def regex_to_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies once lowercased, falling back to ``MATCH_ALL``."""
    return _analyze_sequence(syntax.parse(pattern))[1]


def _analyze_sequence(items: Sequence) -> tuple[set[str] | None, TrigramQuery]:
    """Return the lowercased strings a sequence of regex items can match (None if too many) and the implied query."""
    run, is_exact, required = {""}, True, []
    for opcode, argument in items:
        exact_strings, query = _analyze_item(opcode, argument)
        if (
            exact_strings is not None
            and len(run) * len(exact_strings) <= MAX_EXACT_STRINGS
        ):
            run = {prefix + suffix for prefix in run for suffix in exact_strings}
        else:
            required += [_strings_to_query(run), query]
            run, is_exact = exact_strings or {""}, False
    return run if is_exact else None, all_of([*required, _strings_to_query(run)])


def _analyze_item(opcode, argument) -> tuple[set[str] | None, TrigramQuery]:
    if opcode is syntax.LITERAL:
        return _expand_char_class([(opcode, argument)]), MATCH_ALL
    if opcode is syntax.IN:
        return _expand_char_class(argument), MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        exact_strings, queries = zip(*map(_analyze_sequence, argument[1]))
        return None if None in exact_strings else set().union(*exact_strings), any_of(
            queries
        )
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_item(syntax.BRANCH, (None, [body, []]))
        exact_strings, query = _analyze_sequence(list(body) * min(min_repeats, 3))
        return exact_strings if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _expand_char_class(members: Sequence) -> set[str] | None:
    """Expand a small ASCII character class, or return None. Lowercasing non-ASCII text can be context-dependent."""
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return None
    ranges = [
        bounds if opcode is syntax.RANGE else (bounds, bounds)
        for opcode, bounds in members
    ]
    if any(high > 127 for _, high in ranges):
        return None
    chars = {chr(code).lower() for low, high in ranges for code in range(low, high + 1)}
    return chars if len(chars) <= MAX_EXACT_STRINGS else None


def _strings_to_query(exact_strings: set[str]) -> TrigramQuery:
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in exact_strings
    )


def with_bitmap_slots(texts: DataFrame) -> DataFrame:
    """Add each row's bitmap position as ``block`` and ``bit``. Collisions can only cause false positives."""
    slot = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), slot.bitwiseAND(63).cast("int")
    )
    return texts.withColumns({"block": shiftright(slot, 6), "bit": bit})


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bitmap``) from the lowercased texts for ``trigrams`` (default: all)."""
    pattern = "(?s:...)" if trigrams is None else _build_trie_pattern(sorted(trigrams))
    matches = array_distinct(
        regexp_extract_all(lower("text"), lit(f"(?=({pattern}))"), 1)
    )
    postings = with_bitmap_slots(docs.select("doc_id", "text")).select(
        explode(matches).alias("trigram"), "block", "bit"
    )
    return postings.groupBy("trigram", "block").agg(bit_or("bit").alias("bitmap"))


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a regex for sorted, equal-length words that tests each shared prefix only once."""
    if not words or not words[0]:
        return "" if words else "(?!)"
    tails = {
        f"\\x{{{ord(head):x}}}": [word[1:] for word in group]
        for head, group in groupby(words, lambda w: w[0])
    }
    branches = "|".join(
        head + _build_trie_pattern(rest) for head, rest in tails.items()
    )
    return f"(?=[{''.join(tails)}])(?:{branches})" if len(tails) > 1 else branches


def candidates(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each ``block`` matching any query, with ``matches`` (a bitmap per query). No query may be ``MATCH_ALL``."""
    postings = index.filter(
        col("trigram").isin(sorted(all_of(queries).trigrams))
    ).groupBy("block")
    posting_maps = postings.agg(
        map_from_entries(collect_list(struct("trigram", "bitmap"))).alias("postings")
    )
    matches = array(*[query.over(col("postings")) for query in queries]).cast(
        "array<long>"
    )
    return posting_maps.select("block", matches.alias("matches")).filter(
        exists("matches", lambda bitmap: bitmap != 0)
    )

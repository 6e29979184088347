"""Render conversations as training text that is guaranteed to parse back into the same turns.

The grammar is ``(opener heading ": " content closer "\\n")*``. Within content, the escape character escapes a following
delimiter or escape character and is treated as a literal anywhere else. Each turn is first rendered without escaping
and parsed again. If that round trip fails, progressively stricter escaping is applied until it succeeds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.llm.batches import chunks

# These roles use their capitalised name as the heading. Other roles are percent-encoded and wrapped in brackets.
DEFAULT_ROLES = ("system", "user", "assistant", "tool")

_BATCH_SIZE = 32


class GrammarError(ValueError):
    """Raised when text is not a valid sequence of turns."""


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the code point offsets of its escaped content."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Turn delimiters with a matching renderer and deterministic parser."""

    def __init__(
        self, opener: str = "### ", closer: str = "</turn>", escape: str = "\\"
    ):
        if (
            len(escape) != 1
            or escape in opener + closer
            or opener in closer
            or closer in opener
        ):
            raise ValueError(
                "A template needs two unrelated control strings and one escape character outside them."
            )
        if any(
            closer.startswith(delim[i:])
            for delim in (opener, closer)
            for i in range(1, len(delim))
        ):
            raise ValueError(
                "The closer must not begin with the end of a control string."
            )
        self.opener = opener
        self.closer = closer
        self.escape = escape
        delimiter_pattern = f"{re.escape(opener)}|{re.escape(closer)}"
        escapable_pattern = f"{delimiter_pattern}|{re.escape(escape)}"
        self._header = re.compile(
            rf"{re.escape(opener)}(?:([A-Z][a-z]+)|\[([^\]]*)\]): "
        )
        self._escaped = re.compile(f"{re.escape(escape)}({escapable_pattern})")
        self._token = re.compile(f"{self._escaped.pattern}|{delimiter_pattern}")
        self._escalation = [
            re.compile(pattern)
            for pattern in ("(?!)", delimiter_pattern, escapable_pattern)
        ]

    def unescape(self, content: str) -> str:
        """Return the original text of a turn's escaped content."""
        return self._escaped.sub(r"\1", content)

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns, from left to right without backtracking."""
        turns, offset = [], 0
        while offset < len(rendered):
            header = self._header.match(rendered, offset)
            if header is None:
                raise GrammarError(f"No turn opens at {offset}.")
            stop = next(
                (
                    token
                    for token in self._token.finditer(rendered, header.end())
                    if not token[1]
                ),
                None,
            )
            if stop is None or not rendered.startswith(
                f"{self.closer}\n", stop.start()
            ):
                raise GrammarError(f"The turn at {offset} is not closed.")
            role = header[1].lower() if header[1] else unquote(header[2])
            turns.append(
                Turn(
                    role,
                    self.unescape(rendered[header.end() : stop.start()]),
                    header.end(),
                    stop.start(),
                )
            )
            offset = stop.end() + 1
        return turns

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn]]:
        """Render (role, text) pairs, verify the round trip, and return the text with its parsed turns."""
        rendered = "".join(self._render_turn(role, text) for role, text in turns)
        parsed_turns = self.parse(rendered)
        if [turn[:2] for turn in parsed_turns] != list(turns):
            raise GrammarError(
                "The rendered conversation does not read back as its source."
            )
        return rendered, parsed_turns

    def _render_turn(self, role: str, text: str) -> str:
        heading = (
            role.capitalize() if role in DEFAULT_ROLES else f"[{quote(role, safe='')}]"
        )
        for pattern in self._escalation:
            content = pattern.sub(lambda match: self.escape + match[0], text)
            rendered = f"{self.opener}{heading}: {content}{self.closer}\n"
            if self._reads_back(rendered, role, text):
                return rendered
        raise GrammarError("No escaping makes this turn read back as its source.")

    def _reads_back(self, rendered: str, role: str, text: str) -> bool:
        try:
            return [turn[:2] for turn in self.parse(rendered)] == [(role, text)]
        except GrammarError:
            return False


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_role: str = "assistant",
    part_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    ``loss_spans`` holds the code point offsets in ``text`` of the content of each ``loss_role`` turn. A typical
    conversation produces one row. To spread very long conversations across tasks, a new part starts every
    ``part_turns`` turn numbers and after ``part_chars`` characters. Concatenate the rows in ``part`` order to get
    the full text.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are all rendered. Rows with a null ``conv_id`` form one conversation. Extra columns are ignored,
    and empty input produces empty output.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for chunk_index, chunk in enumerate(_chunk_turns(section_rows, part_chars)):
                text, parsed_turns = template.render(chunk)
                spans = [
                    (turn.start, turn.end)
                    for turn in parsed_turns
                    if turn.role == loss_role
                ]
                yield {
                    "conv_id": conv_id,
                    "part": (section, chunk_index),
                    "text": text,
                    "loss_spans": spans,
                }

    section = coalesce(expr(f"turn div {part_turns:d}"), lit(2**63 - 1))
    filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    df = turns_df.select(
        col("conv_id").cast("long"), section.alias("section"), "turn", *filled_cols
    )
    schema = (
        "conv_id long, part struct<section: long, piece: long>, text string, "
        "loss_spans array<struct<start: long, end: long>>"
    )
    return _map_partition_rows(
        df.repartition("conv_id", "section").sortWithinPartitions(*df.columns),
        render_partition,
        schema,
    )


def audit_chats(
    chats_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_chats`` and return counts and SHA-256 digests, one row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask. A digest must be computed sequentially, so all parts of a
    conversation are streamed through a single task, one part at a time.
    """

    def audit_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = {
                "conv_id": conv_id,
                "n_turns": 0,
                "loss_chars": 0,
                "formatted_chars": 0,
            }
            for text, spans in map(itemgetter("text", "loss_spans"), parts):
                turns = template.parse(text)
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                totals["n_turns"] += len(turns)
                totals["loss_chars"] += len(loss_text)
                totals["formatted_chars"] += len(text)
            yield {
                **totals,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _map_partition_rows(
        chats_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        audit_partition,
        schema,
    )


def _chunk_turns(
    rows: Iterable[dict], part_chars: int
) -> Iterator[list[tuple[str, str]]]:
    chunk, n_chars = [], 0
    for row in rows:
        if n_chars >= part_chars:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append((row["role"], row["text"]))
        n_chars += len(row["role"]) + len(row["text"]) + 1
    yield chunk


def _map_partition_rows(df: DataFrame, transform, schema: str) -> DataFrame:
    """Apply ``transform`` to each partition's row iterator in order, holding only a small batch in memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(
            transform(row for chunk in chunks(batches) for row in chunk.to_pylist()),
            _BATCH_SIZE,
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(transform_batches, schema)

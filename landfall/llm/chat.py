"""Format conversations with text, image, audio and document parts for fine-tuning."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, expr, lit, struct

from landfall.llm.batches import (
    SLICE_BYTES,
    Columns,
    annotate,
    map_batches,
    iter_text_slices,
)
from landfall.llm.chat_template import (
    MediaCosts,
    TurnWriter,
    read_part,
    parse_turns,
    unescape,
)
from landfall.llm.token_counts import TokenCounter
from landfall.llm.vocabulary import Vocabulary

_FORMATTED_SCHEMA = (
    "formatted string, n_tokens bigint, loss_spans array<struct<start: int, end: int>>, "
    "attachments array<struct<type: string, uri: string, tokens: bigint, start: int, end: int>>"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, n_media bigint"
)
_TRAINED_ROLE = "assistant"
_TAGS_PER_TURN = 2


def text_parts(column: str = "text") -> Column:
    """Build the content parts array for a text-only turn."""
    return array(struct(lit("text").alias("type"), col(column).alias("text")))


def _format_turn_batch(
    text_tokens: np.ndarray, roles: pa.Array, parts: pa.Array, costs: MediaCosts
) -> Columns:
    names = roles.to_pylist()
    turns = [
        TurnWriter(role, map(read_part, filter(None, content or ())), costs)
        for role, content in zip(names, parts.to_pylist())
    ]
    media_tokens = np.array(
        [sum(item.tokens for item in turn.attachments) for turn in turns]
    )
    return {
        "formatted": [turn.formatted for turn in turns],
        "n_tokens": text_tokens + media_tokens + _TAGS_PER_TURN,
        "loss_spans": [
            t.text_spans if r == _TRAINED_ROLE else [] for r, t in zip(names, turns)
        ],
        "attachments": [turn.attachments for turn in turns],
    }


def format_turns(
    turns: DataFrame, vocabulary: Vocabulary, costs: MediaCosts = MediaCosts()
) -> DataFrame:
    """Apply the chat template to each row's ``role`` and ``parts``, without a shuffle.

    A part is a struct with a ``type`` and whichever of ``text``, ``uri``, ``width``, ``height``,
    ``seconds`` and ``pages`` apply. Adds or replaces ``formatted`` (the rendered turn),
    ``loss_spans`` (the spans of assistant text), ``attachments`` (in placeholder order) and
    ``n_tokens`` (text tokens, expanded attachment tokens and one token per tag). A NULL role, text
    or list of parts is treated as empty, and NULL parts are skipped.
    """
    counter = turns.sparkSession.sparkContext.broadcast(TokenCounter(vocabulary))
    annotated = annotate(
        turns.select(
            struct("*").alias("own"), expr("concat_ws(' ', parts.text) AS text")
        ),
        lambda texts, *turn_cols: _format_turn_batch(
            counter.value(texts), *turn_cols, costs
        ),
        _FORMATTED_SCHEMA,
        expr("coalesce(own.role, '')"),
        col("own.parts"),
    )
    added_cols = annotated.columns[2:]
    input_cols = [name for name in turns.columns if name.lower() not in added_cols]
    return annotated.select(
        *(col("own")[name].alias(name) for name in input_cols), *added_cols
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for _, batch_slice in iter_text_slices(batch):
            yield from batch_slice.to_pylist()


def _rows_to_columns(rows: Iterable[dict]) -> Columns:
    rows = list(rows)
    return {name: [row[name] for row in rows] for name in rows[0]}


def _chunk_rows(
    rows: Iterable[dict], column: str, max_chars: int
) -> Iterator[list[dict]]:
    """Group consecutive rows into chunks with at most ``max_chars`` characters in ``column``.

    A row that exceeds the limit gets its own chunk.
    """
    chunk, size = [], 0
    for row in rows:
        if chunk and size + len(row[column]) > max_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += len(row[column])
    if chunk:
        yield chunk


def _concat_turns(turns: list[dict]) -> dict:
    shifted = {"loss_spans": [], "attachments": []}
    offset = 0
    for turn in turns:
        for name, spans in shifted.items():
            for span in turn[name]:
                spans.append(
                    {
                        **span,
                        "start": span["start"] + offset,
                        "end": span["end"] + offset,
                    }
                )
        offset += len(turn["text"])
    formatted = "".join(turn["text"] for turn in turns)
    return {
        "formatted": formatted,
        "n_tokens": sum(turn["n_tokens"] for turn in turns),
        **shifted,
    }


def _assemble_conversations(
    batches: Iterator[pa.RecordBatch], piece_chars: int
) -> Iterator[Columns]:
    pieces = (
        {"conv_id": conv_id, "section": section, "piece": index, **_concat_turns(piece)}
        for (conv_id, section), turns in groupby(
            _iter_rows(batches), itemgetter("conv_id", "section")
        )
        for index, piece in enumerate(_chunk_rows(turns, "text", piece_chars))
    )
    return map(_rows_to_columns, _chunk_rows(pieces, "formatted", SLICE_BYTES))


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    costs: MediaCosts = MediaCosts(),
    *,
    section_turns: int | None = 4096,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Concatenate ``format_turns`` output per ``conv_id`` in ``turn`` order, shifting span offsets.

    A typical conversation produces one row. Longer ones are split at turn boundaries into rows
    ordered by ``section`` and ``piece``: sections of ``section_turns`` turn numbers are distributed
    across tasks and streamed into pieces of ``piece_chars``. Turns are never split or dropped.

    Every input row is a turn, including duplicates. Ties on turn number are broken by role and then
    text, and NULL turn numbers sort last. NULL ids form one conversation. Other columns are
    ignored, and empty input produces an empty result.
    """
    section = f"floor(turn / {section_turns})" if section_turns else "0L"
    input_df = turns.select("conv_id", "turn", "role", "parts")
    sorted_turns = (
        format_turns(input_df, vocabulary, costs)
        .drop("parts")
        .withColumnRenamed("formatted", "text")
        .withColumn("section", expr(section))
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", asc_nulls_last("turn"), "role", "text", "attachments"
        )
    )
    key_schema = (
        f"conv_id {dict(input_df.dtypes)['conv_id']}, section bigint, piece int"
    )
    assemble = partial(_assemble_conversations, piece_chars=piece_chars)
    return map_batches(sorted_turns, assemble, f"{key_schema}, {_FORMATTED_SCHEMA}")


def _digest_conversation(pieces: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "n_tokens": 0,
        "n_media": 0,
    }
    for piece in pieces:
        for role, text in parse_turns(piece["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in piece["loss_spans"]:
            text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
        counts["formatted_chars"] += len(piece["text"])
        counts["n_tokens"] += piece["n_tokens"]
        counts["n_media"] += len(piece["attachments"])
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
    digests = (
        {"conv_id": conv_id, **_digest_conversation(pieces)}
        for conv_id, pieces in conversations
    )
    return map(_rows_to_columns, batched(digests, 4096))


def audit_conversations(
    turns: DataFrame, vocabulary: Vocabulary, costs: MediaCosts = MediaCosts()
) -> DataFrame:
    """Round-trip conversations through the template to audit for lost text or injected turns.

    For each ``conv_id``, returns the turn count, a SHA-256 of the roles and contents (each followed
    by a newline), the length and SHA-256 of the unescaped text under the loss mask, and the output
    sizes. SHA-256 must be computed sequentially, so a conversation's pieces are streamed through a
    single task, one at a time. Formatting and token counting run before the shuffle.
    """
    pieces = format_conversations(turns, vocabulary, costs, section_turns=None)
    return map_batches(
        pieces.withColumnRenamed("formatted", "text"),
        _digest_conversations,
        f"conv_id {dict(pieces.dtypes)['conv_id']}, {_DIGEST_SCHEMA}",
    )

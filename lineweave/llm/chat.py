"""Format multimodal conversations (text, images, audio, documents) with a chat template and a loss mask.

Turns are flattened within their partitions. Only the formatted strings are aggregated, in segments of
bounded length, so that no task holds a whole conversation. All positions are zero-based code point offsets.
"""

from collections.abc import Collection, Iterable
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lineweave.functions import exprs
from lineweave.llm.batches import Batches, frugal
from lineweave.llm.chat_parts import (
    CONTROL_STRING,
    TURN_END,
    TURN_START,
    AttachmentTokenConfig,
    PartFlattener,
    escape_role,
    parse_turns,
    parse_part,
    unescape,
)
from lineweave.llm.corpus import sanitize_utf8, materialize, apply_session_defaults
from lineweave.llm.vocabulary import TextEncoder, Vocabulary
from lineweave.plans.timeline import Timeline, running_sum

SEGMENT_CHARS = 1 << 20

_DIGESTS_PER_BATCH = 4096
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ATTACHMENTS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "uri": pa.string(),
            "position": pa.int64(),
            "n_tokens": pa.int64(),
        }
    )
)
_CHECKSUMS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_FORMATTED_TURNS = """
    conv_id long, turn long, formatted string, loss_spans array<struct<start long, end long>>,
    attachments array<struct<kind string, uri string, position long, n_tokens long>>, n_tokens long
"""


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add the ``parts`` column that ``format_turns`` expects to turns that only have a ``text`` column."""
    return turns.withColumn(
        "parts",
        F.expr(f"array(struct('text' AS type, {sanitize_utf8('text')} AS text))"),
    )


def format_turns(
    turns: DataFrame,
    vocabulary: Vocabulary,
    expansion: AttachmentTokenConfig = AttachmentTokenConfig(),
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Flatten each row's ``conv_id``, ``turn``, ``role`` and ``parts`` into one ``formatted`` turn, without a shuffle.

    A part is a struct with a ``type`` and any of the fields of ``Text``, ``Image``, ``Audio`` and
    ``Document``. ``loss_spans`` cover the text of the ``trained_roles``, excluding markers and placeholders.
    ``attachments`` has one entry per placeholder, in order. ``n_tokens`` is the sum of all text tokens,
    one token per marker, and the tokens that each attachment expands to.

    Returns one row per input row. A null role, parts list, part or text is treated as empty. Text is
    never truncated, and extra columns are ignored.
    """
    df = apply_session_defaults(turns).selectExpr(
        "bigint(conv_id) conv_id",
        "bigint(turn) turn",
        f"{sanitize_utf8('role')} role",
        "parts",
    )
    return df.mapInArrow(
        partial(_format_turn_batches, vocabulary, expansion, frozenset(trained_roles)),
        _FORMATTED_TURNS,
    )


def join_turns(
    formatted_turns: DataFrame, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Concatenate turns per ``conv_id`` into ``n_turns``, ``formatted``, ``loss_spans``, ``attachments``, ``n_tokens``.

    A conversation of up to ``segment_chars`` code points produces one row. Longer ones are split across rows
    at turn boundaries. ``offset`` is the total length of the preceding rows; positions are relative to each row.

    Turns are ordered by ``turn``, nulls last, with ties broken by formatted text. Duplicate rows are kept as
    separate turns, rows with a null ``conv_id`` form one conversation, and empty input produces empty output.
    """
    turns = materialize(formatted_turns).selectExpr(
        "*", "turn IS NULL AS is_unnumbered"
    )
    timeline = Timeline.of(turns, ["conv_id"], ["is_unnumbered", "turn", "formatted"])
    with_end_offsets = timeline.scan(reached=running_sum("char_length(formatted)")).rows
    sorted_turns_expr = "sort_array(collect_list(struct(base, formatted, loss_spans, attachments))) AS turns"

    def shift_positions(column: str, fields: str) -> str:
        fields = fields.format(shift="turn.base - offset")
        return f"flatten(transform(turns, turn -> transform(turn.{column}, it -> named_struct({fields})))) AS {column}"

    return (
        with_end_offsets.selectExpr("*", "reached - char_length(formatted) AS base")
        .groupBy(*exprs("conv_id", f"base DIV {segment_chars} AS segment"))
        .agg(
            *exprs(
                "min(base) AS offset",
                "count(*) AS n_turns",
                sorted_turns_expr,
                "sum(n_tokens) AS n_tokens",
            )
        )
        .selectExpr(
            "conv_id",
            "offset",
            "n_turns",
            "array_join(turns.formatted, '') AS formatted",
            shift_positions(
                "loss_spans", "'start', {shift} + it.start, 'end', {shift} + it.end"
            ),
            shift_positions(
                "attachments",
                "'kind', it.kind, 'uri', it.uri, 'position', {shift} + it.position, 'n_tokens', it.n_tokens",
            ),
            "n_tokens",
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse ``formatted`` to add ``turns`` (``role``, ``text``) and the unescaped ``loss_text`` of its loss spans."""

    @F.udf(
        "turns array<struct<role string, text string>>, loss_text string", useArrow=True
    )
    def parse(formatted: str, starts: list[int], ends: list[int]) -> tuple:
        return parse_turns(formatted), _extract_loss_text(formatted, zip(starts, ends))

    parsed = parse("formatted", "loss_spans.start", "loss_spans.end")
    return apply_session_defaults(conversations).withColumns(
        {"turns": parsed.turns, "loss_text": parsed.loss_text}
    )


def compute_checksums(conversations: DataFrame) -> DataFrame:
    """Compute checksums per ``conv_id`` from ``join_turns`` rows, to validate stored output against its source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_sha256``
    hashes the ``loss_chars`` code points in the loss spans. Both use unescaped text. ``formatted_chars`` is the
    total length. Hashing is sequential, so each conversation's rows are processed in order, one at a time.
    """
    segments = apply_session_defaults(conversations).select(
        "conv_id", "offset", "formatted", "loss_spans.start", "loss_spans.end"
    )
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "offset"
    )
    return sorted_segments.mapInArrow(_checksum_batches, from_arrow_schema(_CHECKSUMS))


def _extract_loss_text(formatted: str, spans: Iterable[tuple[int, int]]) -> str:
    return "".join(unescape(formatted[start:end]) for start, end in spans)


@frugal
def _checksum_batches(batches: Batches) -> Batches:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    digests = (
        {"conv_id": conv_id} | _digest_conversation(group)
        for conv_id, group in groupby(segments, itemgetter("conv_id"))
    )
    for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(digest_batch, _CHECKSUMS)


def _digest_conversation(segments: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for segment in segments:
        turns = parse_turns(segment["formatted"])
        loss_text = _extract_loss_text(
            segment["formatted"], zip(segment["start"], segment["end"])
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(segment["formatted"])
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _flatten_turn(
    role: str, parts: list[dict | None] | None, expansion: AttachmentTokenConfig
) -> PartFlattener:
    flattener = PartFlattener(expansion)
    flattener.write(f"{TURN_START}{escape_role(role)}\n")
    for fields in parts or []:
        parse_part(fields or {}).accept(flattener)
    flattener.write(f"{TURN_END}\n")
    return flattener


@frugal
def _format_turn_batches(
    vocabulary: Vocabulary,
    expansion: AttachmentTokenConfig,
    trained_roles: frozenset[str],
    batches: Batches,
) -> Batches:
    encoder = TextEncoder(vocabulary)
    for batch in filter(len, batches):
        roles = batch["role"].to_pylist()
        turns = [
            _flatten_turn(role, parts, expansion)
            for role, parts in zip(roles, batch["parts"].to_pylist())
        ]
        formatted = [turn.result() for turn in turns]
        texts = pa.array(map(CONTROL_STRING.split, formatted))
        n_text_tokens = np.diff(
            encoder.encode(texts.flatten())[1][texts.offsets.to_numpy()]
        )
        n_special_tokens = [
            len((TURN_START, TURN_END))
            + sum(attachment.n_tokens for attachment in turn.attachments)
            for turn in turns
        ]
        loss_spans = [
            turn.text_spans if role in trained_roles else []
            for role, turn in zip(roles, turns)
        ]
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "turn": batch["turn"],
                "formatted": formatted,
                "loss_spans": pa.array(loss_spans, _SPANS),
                "attachments": pa.array(
                    [turn.attachments for turn in turns], _ATTACHMENTS
                ),
                "n_tokens": n_text_tokens + n_special_tokens,
            }
        )

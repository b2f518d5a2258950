"""Exact substring deduplication: remove every byte covered by a window that also occurs earlier in the corpus.

Identical windows are adjacent in a suffix array. Building one corpus-wide array column by column is
infeasible, since each column rereads all earlier ones. Instead, texts are split into short segments and
partitioned so that identical windows are co-located (``minimizers``), and each task builds the array for one
bounded collection of segments at a time (``collection_bwt``). Hashes are used only to partition segments
and to prune those with a unique anchor. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions import exprs
from lineweave.llm.batches import (
    Batches,
    flatten_bytes,
    frugal,
    numbers,
    sizes_to_offsets,
    find_run_offsets,
    to_binary_array,
    rebatch_by_key,
)
from lineweave.llm.collection_bwt import build_suffix_array
from lineweave.llm.corpus import (
    deduplicate_documents,
    get_document_texts,
    sanitize_utf8,
    materialize,
)
from lineweave.llm.minimizers import MIN_GRAM_LENGTH, split_segments
from lineweave.plans.joins import join_without_broadcast, get_shuffle_partitions
from lineweave.plans.staging import release_tables, scratch_scope, get_checkpoint_folder


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeated windows of ``window`` bytes. Only ``window`` affects the result.

    An anchor with more than ``group_segments`` segments is salted into groups of about that size. A
    collection's BWT spills to files in the shared folder once it exceeds ``buffer_bytes``.
    """

    window: int = 100
    group_segments: int = 4096
    buffer_bytes: int = 1 << 18

    def __post_init__(self) -> None:
        if self.window < MIN_GRAM_LENGTH or self.group_segments < 8:
            raise ValueError(
                f"a window needs at least {MIN_GRAM_LENGTH} bytes, and a group at least 8 segments"
            )

    def grams(self) -> Iterator[int]:
        """Yield the anchor length for each pass. Longer anchors are shared less often but produce more segments."""
        return (
            max(MIN_GRAM_LENGTH, int(fraction * self.window))
            for fraction in chain([0.4, 0.8], repeat(1))
        )


def find_repeated_spans(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the sorted, maximal byte ``spans`` (``start``, ``end``) to remove for each ``doc_id`` with repeats.

    A byte of the UTF-8 text is removed if a window covering it also occurs in a document with a smaller
    id, or earlier in the same document. Windows may overlap, never cross documents, and are matched against
    the original input. The first of several identical texts is therefore kept, and null, empty and short texts
    are unaffected. Texts are never truncated. Null or duplicate ids and extra columns are handled as in
    ``get_document_texts``.
    """
    pending = get_document_texts(docs).selectExpr(
        "doc_id", "0L AS origin", "binary(text) AS data"
    )
    span_dfs = []
    with scratch_scope(docs.sparkSession) as keep:
        # For salted anchors, the first occurrences from each group are compared in another pass.
        for gram in search.grams():
            pass_result = _run_search_pass(pending, search, gram)
            span_dfs.append(pass_result.where("data IS NULL").drop("data"))
            pending = pass_result.where("data IS NOT NULL").selectExpr(
                "doc_id", "start AS origin", "data"
            )
            if pending.count() == 0:
                break
        return keep(materialize(_merge_spans(reduce(DataFrame.union, span_dfs))))


def get_retained_bytes(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_bytes``, its repeated ``spans``, and the bytes outside them (``kept``)."""
    return _with_spans(get_document_texts(docs), search).selectExpr(
        "doc_id",
        "bigint(length(_data)) AS n_bytes",
        "_spans AS spans",
        f"binary({_concat_outside_spans('_spans')}) AS kept",
    )


def remove_repeated_spans(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Apply ``deduplicate_documents`` and remove the repeated spans from each ``text``, preserving all columns.

    If a span boundary falls inside a multi-byte character, the character is kept when its first byte is.
    Null texts remain null.
    """

    def align_to_char_boundary(offset: str) -> str:
        return f"{offset} + length(regexp_extract(hex(substring(_data, int({offset} + 1), 3)), '^([89AB].)*', 0)) DIV 2"

    aligned_spans = f"transform(_spans, it -> struct({align_to_char_boundary('it.start')} AS start, {align_to_char_boundary('it.end')} AS end))"
    joined = _with_spans(
        deduplicate_documents(docs).selectExpr("doc_id", "text", "struct(*) AS row"),
        search,
    )
    text = F.expr(f"IF(size(_spans) = 0, text, {_concat_outside_spans(aligned_spans)})")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    joined = join_without_broadcast(
        docs, find_repeated_spans(docs, search), "doc_id", "left"
    )
    return joined.selectExpr(
        "*",
        f"binary({sanitize_utf8('text')}) AS _data",
        "nvl(spans, array()) AS _spans",
    )


def _concat_outside_spans(spans: str) -> str:
    starts = f"array_prepend({spans}.end, 0L)"
    ends = f"array_append({spans}.start, bigint(length(_data)))"
    substring_expr = "string(substring(_data, int(low + 1), int(high - low)))"
    return (
        f"array_join(zip_with({starts}, {ends}, (low, high) -> {substring_expr}), '')"
    )


def _run_search_pass(
    pending: DataFrame, search: RepeatSearchConfig, gram: int
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``): confirmed repeats if ``data`` is null, otherwise unresolved."""
    schema = "doc_id long, origin long, start int, length int, anchor long, uses int"
    segments = pending.mapInArrow(
        partial(_segment_batches, search.window, gram), schema
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(*exprs("sum(uses) AS all_uses", "count(*) AS size"))
        .where("all_uses > 1")
    )
    candidates = materialize(
        join_without_broadcast(
            segments,
            shared_anchors.selectExpr(
                "anchor", f"ceil(size / {search.group_segments}) AS groups"
            ),
            "anchor",
        )
        .withColumn(
            "group", F.expr("anchor ^ pmod(xxhash64(doc_id, origin + start), groups)")
        )
        .withColumn(
            "one",
            F.expr(
                "struct(start, length, group, groups > 1 AS is_part, uses > 1 AS is_periodic)"
            ),
        )
        .repartition("doc_id", "origin")
        .groupBy("doc_id", "origin")
        .agg(*exprs("sort_array(collect_list(one)) AS segments"))
    )
    pass_result = materialize(
        pending.join(candidates.hint("merge"), ["doc_id", "origin"])
        .mapInArrow(
            _fetch_segment_data,
            "doc_id long, start long, group long, is_part boolean, is_periodic boolean, data binary",
        )
        .repartition(get_shuffle_partitions(pending), "group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(
                _detect_repeats, search, get_checkpoint_folder(pending.sparkSession)
            ),
            "doc_id long, start long, end long, data binary",
        )
    )
    release_tables(candidates)
    return pass_result


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Each window belongs to only one span, so spans never nest and their starts and ends sort in the same order.
    """
    window_spec = "OVER (PARTITION BY doc_id ORDER BY start)"
    return (
        spans.selectExpr(
            "doc_id",
            f"IF(lag(end) {window_spec} >= start, NULL, start) AS opens",
            f"IF(lead(start) {window_spec} <= end, NULL, end) AS closes",
        )
        .groupBy("doc_id")
        .agg(
            *exprs(
                "sort_array(collect_list(opens)) AS start",
                "sort_array(collect_list(closes)) AS end",
            )
        )
        .selectExpr("doc_id", "arrays_zip(start, end) AS spans")
    )


@frugal
def _segment_batches(window: int, gram: int, batches: Batches) -> Batches:
    for batch in batches:
        segments = split_segments(*flatten_bytes(batch["data"]), window, gram)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(segments.rows),
                "origin": batch["origin"].take(segments.rows),
                "start": segments.starts.astype(np.int32),
                "length": segments.lengths.astype(np.int32),
                "anchor": segments.anchors,
                "uses": segments.uses.astype(np.int32),
            }
        )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Extract short, possibly overlapping byte ranges from ``data``."""
    max_length = lengths.max(initial=1)
    padded = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    return to_binary_array(
        padded[np.arange(max_length) < lengths[:, None]], sizes_to_offsets(lengths)
    )


@frugal
def _fetch_segment_data(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        rows = batch["segments"].value_parent_indices().to_numpy()
        segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
        starts, lengths = numbers(segments, "start", "length")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": batch["origin"].to_numpy()[rows] + starts,
            }
            | {name: segments[name] for name in ("group", "is_part", "is_periodic")}
            | {"data": _extract_substrings(data, offsets[rows] + starts, lengths)}
        )


@frugal
def _detect_repeats(
    search: RepeatSearchConfig, folder: str, batches: Batches
) -> Batches:
    for batch in rebatch_by_key(batches, "group"):
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = flatten_bytes(batch["data"])
        origins, is_salted = numbers(batch, "start", "is_part")
        is_repeat = _flag_repeated_windows(batch, search, folder)

        # Group windows into runs that end when the repeat flag changes or after a segment's last window.
        last_window_starts = offsets[1:] - search.window
        bounds = np.sort(
            np.concatenate(
                [find_run_offsets(is_repeat), offsets, last_window_starts + 1]
            )
        )
        starts = bounds[:-1]
        lengths = np.diff(bounds) + search.window - 1
        starts = starts[lengths >= search.window]
        lengths = lengths[lengths >= search.window]
        rows = np.searchsorted(offsets, starts, "right") - 1
        for unresolved in (False, True):
            mask = (starts <= last_window_starts[rows]) & (
                is_salted[rows] & ~is_repeat[starts]
                if unresolved
                else is_repeat[starts]
            )
            span_starts = (origins[rows] + starts - offsets[rows])[mask]
            spans = {
                "doc_id": batch["doc_id"].take(rows[mask]),
                "start": span_starts,
                "end": span_starts + lengths[mask],
            }
            span_data = (
                _extract_substrings(data, starts[mask], lengths[mask])
                if unresolved
                else pa.nulls(len(span_starts), "binary")
            )
            yield pa.record_batch(spans | {"data": span_data})


def _flag_repeated_windows(
    segments: pa.RecordBatch, search: RepeatSearchConfig, folder: str
) -> np.ndarray:
    """Return a mask of the byte offsets at which a repeated window starts. ``segments`` must be in corpus order."""
    groups, is_periodic = numbers(segments, "group", "is_periodic")
    offsets = flatten_bytes(segments["data"])[1]
    # Deduplicate the collection first: every window in a later copy of a segment is a repeat.
    codes = segments["data"].dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    is_repeat = np.repeat(~is_first, np.diff(offsets))

    # A segment can share a window only with another in its group or, if it is periodic, with itself.
    rows = np.flatnonzero(is_first)
    _, group_indices, group_sizes = np.unique(
        groups[rows], return_inverse=True, return_counts=True
    )
    rows = rows[(group_sizes[group_indices] > 1) | is_periodic[rows]]
    if len(rows):
        data, bounds = flatten_bytes(segments["data"].take(rows))
        suffixes, lcp = build_suffix_array(
            data, bounds, search.window, folder, search.buffer_bytes
        )
        run_starts = np.flatnonzero(lcp < search.window)
        first_positions = np.repeat(
            np.minimum.reduceat(suffixes, run_starts),
            np.diff(run_starts, append=len(suffixes)),
        )
        repeat_positions = suffixes[suffixes > first_positions]
        is_repeat[
            repeat_positions
            + np.repeat(offsets[rows] - bounds[:-1], np.diff(bounds))[repeat_positions]
        ] = True
    return is_repeat

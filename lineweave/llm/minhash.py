"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

MinHash LSH banding generates candidate pairs. Their signatures are compared one batch of hashes at a time,
and a pair is pruned as soon as its posterior probability of reaching the threshold is negligible (Satuluri
and Parthasarathy, 2012). The remaining pairs are verified against their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from lineweave.functions import exprs
from lineweave.llm.batches import (
    Batches,
    flatten_bytes,
    frugal,
    numbers,
    sizes_to_offsets,
    find_run_offsets,
    mix_hash64,
    to_list_array,
    expand_ranges,
    rebatch_by_key,
)
from lineweave.llm.buckets import classes, shared_buckets
from lineweave.llm.corpus import deduplicate_documents, get_document_texts, materialize
from lineweave.plans.joins import join_without_broadcast, get_shuffle_partitions
from lineweave.plans.staging import scratch_scope

_SHINGLES_PER_STEP = 512
_PAIRS_PER_STEP = 1 << 16
_CACHED_SHINGLES = 500_000


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching documents at a Jaccard threshold of ``percent`` over ``shingle_words``-word shingles.

    ``miss_probability`` bounds both the probability that a pair exactly at the threshold shares no band and
    the posterior probability that a pruned pair is a true match. More similar pairs are far less likely to
    be missed. Each side of a tile holds about ``tile_documents`` documents or ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32
    tile_documents: int = 512
    tile_shingles: int = 250_000

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_hashes
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def hashes(self) -> int:
        return (
            math.ceil(self.bands * self.band_hashes / self.batch_hashes)
            * self.batch_hashes
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative hash matches a pair needs after each batch to avoid being pruned.

        Under a uniform prior, m matches among n hashes give the posterior Beta(m + 1, n - m + 1). Its
        mass above the threshold t equals the CDF of Binomial(n + 1, t) at m.
        """
        threshold = self.percent / 100
        hash_counts = range(self.batch_hashes, self.hashes + 1, self.batch_hashes)

        def binomial_cdf(trials: int) -> Iterator[float]:
            pmf = np.ones(1)
            for _ in range(trials):
                pmf = np.convolve(pmf, [1 - threshold, threshold])
            return accumulate(pmf)

        return [
            min(
                n,
                sum(
                    p < self.miss_probability / len(hash_counts)
                    for p in binomial_cdf(n + 1)
                ),
            )
            for n in hash_counts
        ]


def find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than one
    shingle yields a single shingle. Null, empty or blank texts have no shingles and never match.
    Texts are never truncated, and empty input returns no rows. Null or duplicate ids and extra
    columns are handled as in ``get_document_texts``.
    """
    texts = get_document_texts(docs)
    with scratch_scope(docs.sparkSession) as retain:
        schema = "doc_id long, n_shingles long, digest binary, signature binary"
        sketches = materialize(
            texts.mapInArrow(partial(_compute_signatures, similarity), schema)
        )
        # Deduplicate identical shingle sets so that only the smallest doc_id of each goes through LSH.
        representatives = (
            sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(*exprs("min(doc_id) AS first"))
        )
        members = materialize(
            join_without_broadcast(
                sketches.drop("signature"), representatives, "digest", "left"
            ).drop("digest")
        )
        unique_sketches = join_without_broadcast(
            sketches,
            members.where("doc_id = first").select("doc_id"),
            "doc_id",
            "left_semi",
        )

        collisions = shared_buckets(_explode_lsh_bands(unique_sketches, similarity))
        candidate_ids = collisions.selectExpr(
            "explode(array(doc_id, pivot)) AS doc_id"
        ).distinct()
        candidates = materialize(
            sketches.join(candidate_ids, "doc_id", "left_semi").join(
                texts.hint("merge"), "doc_id"
            )
        )
        components = classes(
            collisions, partial(_link_candidates, candidates, similarity)
        ).toDF("first", "class_id")

        clusters = (
            join_without_broadcast(members, components, "first", "left")
            .selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(class_id, first, doc_id) AS component_id",
            )
            .selectExpr("*", "doc_id = component_id AS kept")
        )
        return retain(materialize(clusters))


def remove_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``deduplicate_documents`` that ``find_near_duplicates`` keeps, with all input columns."""
    retained_ids = find_near_duplicates(docs, similarity).where("kept").select("doc_id")
    return join_without_broadcast(
        deduplicate_documents(docs), retained_ids, "doc_id", "left_semi"
    ).select(*docs.columns)


def _explode_lsh_bands(sketches: DataFrame, similarity: MinHashConfig) -> DataFrame:
    band_bytes = 2 * similarity.band_hashes
    weight_expr = f"greatest(1 / {similarity.tile_documents}, least(1, n_shingles / {similarity.tile_shingles}))"
    return sketches.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS table"
    ).selectExpr(
        "table",
        f"xxhash64(table, substring(signature, table * {band_bytes} + 1, {band_bytes})) AS bucket",
        "doc_id",
        f"CAST({weight_expr} AS DECIMAL(7, 6)) AS weight",
    )


def _link_candidates(
    suspects: DataFrame, similarity: MinHashConfig, tiles: DataFrame
) -> DataFrame:
    """Return edges for verified pairs. Signatures are joined to all tile rows, texts only to those that survive pruning."""

    def join_and_partition(df: DataFrame, *columns: str) -> DataFrame:
        joined = join_without_broadcast(
            df, suspects.select("doc_id", *columns), "doc_id"
        )
        return joined.repartition(
            get_shuffle_partitions(df), "tile"
        ).sortWithinPartitions("tile")

    candidates = join_and_partition(tiles, "n_shingles", "signature").mapInArrow(
        partial(_prune_candidates, similarity, similarity.least_matches()),
        "tile long, doc_id long, label long, partners array<long>",
    )
    return join_and_partition(candidates, "text").mapInArrow(
        partial(_verify_candidates, similarity), "src long, dst long"
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    dictionary_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(dictionary_hashes, np.uint64)[encoded.indices.to_numpy()]
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word), minlength=len(texts)
    )

    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    word_hashes = np.insert(
        word_hashes, np.repeat(np.cumsum(word_counts), shingle_size - 1), 0
    )
    shingles = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + len(shingles)]
        )
    shingles = mix_hash64(shingles)
    for start, n_words in zip(
        sizes_to_offsets(word_counts + shingle_size - 1).tolist(), word_counts.tolist()
    ):
        doc_shingles = np.sort(
            shingles[start : start + max(n_words - shingle_size + 1, min(n_words, 1))]
        )
        yield doc_shingles[find_run_offsets(doc_shingles)[:-1]]


@frugal
def _compute_signatures(similarity: MinHashConfig, batches: Batches) -> Batches:
    """Compute MinHash signatures: the low 16 bits of the minimum shingle hash under each multiplicative permutation."""
    permutations = (
        mix_hash64(np.arange(1, similarity.hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )

    def compute_sketch(shingles: np.ndarray) -> tuple[int, bytes, bytes]:
        min_hashes = np.full_like(permutations, 0xFFFFFFFF)
        values = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            min_hashes = np.minimum(
                min_hashes,
                (values[start : start + _SHINGLES_PER_STEP] * permutations).min(axis=0),
            )
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            min_hashes.astype("<u2").tobytes(),
        )

    for batch in filter(len, batches):
        sizes, digests, signatures = zip(
            *map(
                compute_sketch, _hash_shingles(batch["text"], similarity.shingle_words)
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "signature": signatures,
            }
        )


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs within each tile, in chunks of bounded size."""
    tiles, labels, is_probe, is_target, is_core = numbers(
        batch, "tile", "label", "is_probe", "is_target", "is_core"
    )
    probes = np.flatnonzero(is_probe)
    starts, ends = (
        np.searchsorted(tiles, tiles[probes], side) for side in ("left", "right")
    )
    chunk_offsets = find_run_offsets(np.cumsum(ends - starts) // _PAIRS_PER_STEP)
    for chunk in map(slice, chunk_offsets[:-1], chunk_offsets[1:]):
        probe_indices, positions = expand_ranges(ends[chunk] - starts[chunk])
        left = probes[chunk][probe_indices]
        right = starts[chunk][probe_indices] + positions
        is_candidate = is_target[right] & (
            is_core[right] | (labels[left] < labels[right])
        )
        yield left[is_candidate], right[is_candidate]


@frugal
def _prune_candidates(
    similarity: MinHashConfig, least_matches: list[int], batches: Batches
) -> Batches:
    """Prune candidate pairs and yield the rows still in a pair, listing each probe's candidates in ``partners``."""
    for batch in rebatch_by_key(batches, "tile"):
        doc_ids, tables, sizes = numbers(batch, "doc_id", "table", "n_shingles")
        signatures = (
            flatten_bytes(batch["signature"])[0].view("<u2").reshape(len(batch), -1)
        )
        hash_batches = signatures.reshape(len(batch), -1, similarity.batch_hashes)
        bands = signatures[:, : similarity.bands * similarity.band_hashes].reshape(
            len(batch), similarity.bands, -1
        )
        retained_pairs = [np.empty((2, 0), np.int64)]
        for left, right in _iter_candidate_pairs(batch):
            min_sizes = np.minimum(sizes[left], sizes[right])
            max_sizes = np.maximum(sizes[left], sizes[right])
            is_candidate = 100 * min_sizes >= similarity.percent * max_sizes
            matches = np.zeros(len(left), np.int64)
            for i, min_matches in enumerate(least_matches):
                left = left[is_candidate]
                right = right[is_candidate]
                matches = matches[is_candidate] + (
                    hash_batches[left, i] == hash_batches[right, i]
                ).sum(axis=1)
                is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            first_shared_band = (bands[left] == bands[right]).all(axis=2).argmax(axis=1)
            retained_pairs.append(
                np.stack([left, right])[:, first_shared_band >= tables[left]]
            )

        left, right = np.concatenate(retained_pairs, axis=1)
        candidate_ids = to_list_array(
            doc_ids[right], np.searchsorted(left, np.arange(len(batch) + 1))
        )
        rows = batch.select(["tile", "doc_id", "label"]).append_column(
            "partners", candidate_ids
        )
        yield rows.take(np.union1d(left, right))


def _build_shingle_set(text: bytes, shingle_size: int) -> set[bytes]:
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    ) or {b" ".join(words)}


@frugal
def _verify_candidates(similarity: MinHashConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        edges = np.array(
            list(_iter_spanning_links(batch, similarity)), np.int64
        ).reshape(-1, 2)
        yield pa.record_batch({"src": edges[:, 0], "dst": edges[:, 1]})


def _iter_spanning_links(
    batch: pa.RecordBatch, similarity: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges verified by exact Jaccard similarity, skipping pairs already connected within the batch."""
    doc_ids = batch["doc_id"].to_pylist()
    texts = dict(zip(doc_ids, batch["text"].cast(pa.binary()).to_pylist()))
    labels = dict(zip(doc_ids, batch["label"].to_pylist()))
    parents = {}

    # Size the cache from the text length: each word takes at least two bytes, including its separator.
    @lru_cache(max(2, 2 * _CACHED_SHINGLES * len(batch) // batch["text"].nbytes))
    def get_shingles(doc_id: int) -> set[bytes]:
        return _build_shingle_set(texts[doc_id], similarity.shingle_words)

    def find_root(doc_id: int) -> int:
        while labels[doc_id] in parents:
            labels[doc_id] = parents[labels[doc_id]]
        return labels[doc_id]

    for probe, candidates in zip(doc_ids, batch["partners"]):
        for candidate in candidates.values.to_numpy().tolist():
            if find_root(probe) != find_root(candidate):
                probe_shingles = get_shingles(probe)
                candidate_shingles = get_shingles(candidate)
                overlap = len(probe_shingles & candidate_shingles)
                if 100 * overlap >= similarity.percent * (
                    len(probe_shingles) + len(candidate_shingles) - overlap
                ):
                    yield labels[probe], labels[candidate]
                    parents[max(labels[probe], labels[candidate])] = min(
                        labels[probe], labels[candidate]
                    )

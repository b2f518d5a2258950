"""128-bit SimHash fingerprints (Charikar, 2002) and near-duplicate clustering by Hamming distance.

The search uses the permuted tables of Manku, Jain and Das Sarma (2007). Fingerprints are split into blocks,
and two fingerprints within the radius differ in at most ``radius`` blocks. With one table for each
combination of leading blocks, every such pair shares a bucket in at least one table.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame

from lineweave.functions import exprs
from lineweave.llm.buckets import classes, shared_buckets
from lineweave.llm.corpus import materialize, apply_session_defaults
from lineweave.plans.joins import join_without_broadcast, get_shuffle_partitions
from lineweave.plans.staging import scratch_scope

BITS = 128
RADIUS = 6
KEY_BLOCKS = 2
TILE_ROWS = 512

# Use term length as a proxy for rarity, so that a fingerprint depends only on its own text.
TERM_WEIGHT = "least(char_length(_term), 12)"

_HALVES = ("high", "low")
_LANES = 1 << 32 | 1


def compute_fingerprints(
    docs: DataFrame, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of ``text`` for each key, as 32 hexadecimal digits.

    Each distinct lowercase word adds ``TERM_WEIGHT`` to the bits set in its hash and subtracts it from the
    others. A bit is 1 if its total is positive, so ties give 0 and null, empty or blank texts give all zeros.
    Texts are never truncated. Rows with the same key, including a null key, are aggregated, so duplicate
    rows have no effect. Empty input returns no rows, and extra columns are ignored.
    """
    terms = apply_session_defaults(docs).selectExpr(
        *key_cols,
        r"explode(array_distinct(split(lower(nvl(text, '')), '\\s+'))) AS _term",
    )
    hashes = [
        f"xxhash64({seed}, _term) AS _{half}" for seed, half in enumerate(_HALVES)
    ]
    terms = terms.selectExpr(*key_cols, f"bigint({TERM_WEIGHT}) AS _weight", *hashes)

    # Each sum packs the counters for two bits, 32 positions apart. They cannot overflow, because
    # a text's total weight is bounded by its length.
    sum_exprs = [
        f"sum((shiftright(_{half}, {bit}) & {_LANES}) * _weight) AS _{half}_{bit}"
        for half in _HALVES
        for bit in range(32)
    ]
    weight_sums = terms.groupBy(*key_cols).agg(
        *exprs("sum(_weight) AS _all", *sum_exprs)
    )

    def lane_to_hex(half: str, lane: int) -> str:
        bit_weights = [
            f"(shiftright(_{half}_{bit}, {lane}) & {(1 << 32) - 1})"
            for bit in range(32)
        ]
        bits = " + ".join(
            f"IF(2 * {weight} > _all, {1 << bit}L, 0L)"
            for bit, weight in enumerate(bit_weights)
        )
        return f"lpad(lower(hex({bits})), 8, '0')"

    hex_parts = ", ".join(
        lane_to_hex(half, lane) for half in _HALVES for lane in (32, 0)
    )
    return weight_sums.selectExpr(*key_cols, f"concat({hex_parts}) AS fingerprint")


def hamming_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    distance = " + ".join(
        f"bit_count({_fingerprint_half(left, half)} ^ {_fingerprint_half(right, half)})"
        for half in _HALVES
    )
    return f"1 - ({distance}) / {BITS}"


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each ``doc_id`` and ``fingerprint`` with a ``class_id``: the smallest id in its connected component.

    All fingerprints that differ in at most ``radius`` bits are linked, with no false negatives. Each table is
    keyed on ``key_blocks`` of ``radius + key_blocks`` blocks. The key should be wider than log2(document count)
    bits, but more blocks require more tables. Rows with a null in either column are dropped,
    duplicate rows are preserved, and extra columns are ignored.
    """
    fingerprints = (
        apply_session_defaults(fingerprints).select("doc_id", "fingerprint").dropna()
    )
    with scratch_scope(fingerprints.sparkSession) as keep:
        # Search only the distinct fingerprints, each identified by a surrogate key.
        distinct = materialize(
            fingerprints.groupBy("fingerprint")
            .agg(*exprs("min(doc_id) AS first"))
            .selectExpr("*", "monotonically_increasing_id() AS doc_id")
            .selectExpr(
                "*",
                *(
                    f"{_fingerprint_half('fingerprint', half)} AS {half}"
                    for half in _HALVES
                ),
            )
        )
        masks = distinct.selectExpr(
            "*", f"inline(array({', '.join(_table_masks(radius, key_blocks))}))"
        )
        members = masks.selectExpr(
            "table",
            "xxhash64(table, high & high_mask, low & low_mask) AS bucket",
            "doc_id",
            f"CAST({1 / tile_rows} AS DECIMAL(7, 6)) AS weight",
        )
        components = classes(
            shared_buckets(members), partial(_link_within_radius, distinct, radius)
        )
        labeled = materialize(
            distinct.join(components, "doc_id", "left").selectExpr(
                "fingerprint", "first", "nvl(class_id, doc_id) AS label"
            )
        )
        class_ids = labeled.groupBy("label").agg(*exprs("min(first) AS class_id"))
        assignments = join_without_broadcast(labeled, class_ids, "label").select(
            "fingerprint", "class_id"
        )
        return keep(
            materialize(
                join_without_broadcast(fingerprints, assignments, "fingerprint").select(
                    "doc_id", "fingerprint", "class_id"
                )
            )
        )


def _fingerprint_half(fingerprint: str, half: str) -> str:
    return f"bigint(conv(substring({fingerprint}, {1 + 16 * _HALVES.index(half)}, 16), 16, -10))"


def _table_masks(radius: int, key_blocks: int) -> list[str]:
    """Return SQL for each table's leading-block bitmask. Grouping by masked bits replaces sorting permuted copies."""
    n_blocks = radius + key_blocks
    blocks = [
        (1 << BITS * (block + 1) // n_blocks) - (1 << BITS * block // n_blocks)
        for block in range(n_blocks)
    ]
    masks = [f"'{sum(leading):032x}'" for leading in combinations(blocks, key_blocks)]
    return [
        f"struct({table} AS table, {_fingerprint_half(mask, 'high')} AS high_mask, {_fingerprint_half(mask, 'low')} AS low_mask)"
        for table, mask in enumerate(masks)
    ]


def _link_within_radius(
    distinct: DataFrame, radius: int, tiles: DataFrame
) -> DataFrame:
    """Return one edge from each probe's class to every class that has a target within ``radius``."""
    member = "struct(label, is_core, high, low)"
    distance = "bit_count(target.high ^ probe.high) + bit_count(target.low ^ probe.low)"
    neighbors = f"filter(targets, target -> (target.is_core OR target.label > probe.label) AND {distance} <= {radius})"
    adjacency = f"struct(probe.label AS src, array_distinct({neighbors}.label) AS near)"
    agg_exprs = [
        f"collect_list({member}) FILTER (WHERE is_{side}) AS {side}s"
        for side in ("probe", "target")
    ]
    return (
        join_without_broadcast(tiles, distinct.select("doc_id", *_HALVES), "doc_id")
        .repartition(get_shuffle_partitions(tiles), "tile")
        .groupBy("tile")
        .agg(*exprs(*agg_exprs))
        .selectExpr(f"inline(transform(probes, probe -> {adjacency}))")
        .selectExpr("src", "explode_outer(near) AS dst")
        .dropna()
        .distinct()
    )

"""Find datasets that are read together or have similar inputs, without enumerating all pairs."""

from fractions import Fraction

from pyspark.sql import DataFrame

from lineweave.functions import exprs, set_fingerprint
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators.graph import DatasetGraph, assign_node_ids, with_dataset_names
from lineweave.plans.joins import (
    explode_range,
    join_skewed_to_aggregate,
    get_shuffle_partitions,
)
from lineweave.plans.staging import materialize
from lineweave.plans.timeline import Timeline, with_global_index, running_count

_TABLES_PER_BLOCK = 256

# An input is frequent if it occurs in more sets than the threshold; a small set has at most _SMALL_SET_SIZE inputs.
_FREQUENT_INPUT_THRESHOLD = 16
_SMALL_SET_SIZE = 128


def find_co_read_datasets(reads: DataFrame) -> DataFrame:
    """Return dataset pairs read together by at least two statements (``process_qn``), with exact counts.

    A dataset's *widest* statement is the one with the most inputs. A pair shared by two statements
    must occur in one that is the widest for neither dataset. Pair generation therefore excludes each
    dataset from its widest statement, so a single huge statement generates no pairs. The excluded
    statements are added back to the counts with a lookup.
    """
    reads = materialize(reads.selectExpr("process_qn", *ENTITY_KEY_COLUMNS).distinct())
    input_counts = reads.groupBy("process_qn").agg(*exprs("count(*) AS width"))
    tables = assign_node_ids(
        join_skewed_to_aggregate(reads, input_counts, "process_qn")
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            *exprs(
                "count(*) AS n",
                "max_by(process_qn, struct(width, process_qn)) AS widest",
            )
        )
        .where("n > 1")
    )
    members = materialize(
        reads.join(tables, ENTITY_KEY_COLUMNS).selectExpr(
            "process_qn", "node", "process_qn = widest AS is_widest"
        )
    )
    pairs = _count_pairs(members.where("NOT is_widest"))
    for side, other_side in ("ab", "ba"):
        table_details = tables.selectExpr(
            f"node AS {side}",
            f"type_name AS type_{side}",
            f"qualified_name AS qn_{side}",
            f"n AS n_{side}",
            f"widest AS widest_{side}",
        )
        membership_lookup = members.selectExpr(
            f"process_qn AS widest_{side}",
            f"node AS {other_side}",
            f"true AS in_widest_{side}",
        )
        pairs = pairs.join(table_details, side).join(
            membership_lookup, [f"widest_{side}", other_side], "left"
        )
    n_both_expr = "elsewhere + int(in_widest_a IS TRUE) + int(in_widest_b IS TRUE AND widest_a != widest_b)"
    return (
        pairs.selectExpr(
            "type_a", "qn_a", "type_b", "qn_b", f"{n_both_expr} AS n_both", "n_a", "n_b"
        )
        .where("n_both > 1")
        .selectExpr("*", "n_both / (n_a + n_b - n_both) AS jaccard")
    )


def _count_pairs(members: DataFrame) -> DataFrame:
    """Count co-occurrences, deduplicating and weighting identical input sets and splitting large ones into blocks."""
    distinct_sets = (
        members.groupBy("process_qn")
        .agg(*exprs(f"{set_fingerprint('node')} AS content"))
        .where("content.size > 1")
        .groupBy("content")
        .agg(*exprs("min(process_qn) AS process_qn", "count(*) AS weight"))
        .selectExpr(
            "process_qn",
            "weight",
            f"content.size DIV {_TABLES_PER_BLOCK} + 1 AS blocks",
        )
    )
    weighted_members = materialize(members.join(distinct_sets, "process_qn"))
    join_keys = ["process_qn", "block_a", "block_b"]
    left, right = (
        weighted_members.selectExpr(
            "process_qn",
            f"node AS {side}",
            f"weight AS weight_{side}",
            f"pmod(xxhash64(node), blocks) AS block_{side}",
            f"explode(sequence(0, blocks - 1)) AS block_{other_side}",
        )
        for side, other_side in ("ab", "ba")
    )
    num_partitions = get_shuffle_partitions(members)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .where("a < b")
        .groupBy("a", "b")
        .agg(*exprs("sum(weight_a) AS elsewhere"))
    )


def find_similar_input_sets(
    graph: DatasetGraph, threshold: Fraction, min_inputs: int
) -> DataFrame:
    """Return all dataset pairs whose direct inputs have an exact Jaccard index of at least ``threshold``.

    Identical input sets are deduplicated for the search and expanded to dataset pairs only in the result.
    """
    fingerprints = graph.edges.groupBy("dst").agg(
        *exprs(f"{set_fingerprint('src')} AS content")
    )
    datasets = with_global_index(
        fingerprints.where(f"content.size >= {min_inputs}"), ["content", "dst"], "place"
    )
    aggregations = exprs(
        "min(dst) AS dst",
        "content.size AS size",
        "min(place) AS first",
        "max(place) AS last",
    )
    distinct_sets = materialize(
        datasets.groupBy("content").agg(*aggregations).drop("content")
    )
    members = materialize(graph.edges.join(distinct_sets.select("dst", "size"), "dst"))
    similar_sets = (
        generate_candidate_pairs(members, threshold)
        .join(members.selectExpr("dst AS a", "src"), "a")
        .join(members.selectExpr("dst AS b", "src"), ["b", "src"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(*exprs("count(*) AS n_shared"))
        .where(
            _ratio_at_least_expr("n_shared", threshold, "size_a + size_b - n_shared")
        )
        .selectExpr(
            "a", "b", "n_shared", "n_shared / (size_a + size_b - n_shared) AS jaccard"
        )
        .union(
            distinct_sets.where("first < last").selectExpr("dst", "dst", "size", "1D")
        )
        .join(
            distinct_sets.selectExpr("dst AS a", "first AS first_a", "last AS last_a"),
            "a",
        )
        .join(
            distinct_sets.selectExpr("dst AS b", "first AS first_b", "last AS last_b"),
            "b",
        )
    )
    left_expanded = explode_range(similar_sets, "first_a", "last_a", "place_a")
    pairs = (
        explode_range(
            left_expanded, "IF(a = b, place_a + 1, first_b)", "last_b", "place_b"
        )
        .join(datasets.selectExpr("place AS place_a", "dst AS one"), "place_a")
        .join(datasets.selectExpr("place AS place_b", "dst AS other"), "place_b")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "n_shared", "jaccard"
        )
    )
    named_pairs = with_dataset_names(
        pairs, graph.nodes, a=("type_a", "qn_a"), b=("type_b", "qn_b")
    )
    return named_pairs.selectExpr(
        "type_a", "qn_a", "type_b", "qn_b", "n_shared", "jaccard"
    )


def generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs (``a``, ``b``, ``size_a``, ``size_b``) from distinct sets (``dst``, ``size``, ``src``).

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with inputs sorted by ascending frequency,
    similar sets must have overlapping prefixes. If the first shared input is frequent, small sets must also
    share a second one in an extended prefix (Wang, Li and Feng, 2012), and both inputs form the join key.
    """
    min_overlap_ratio = threshold / (1 + threshold)
    frequencies = members.groupBy("src").agg(*exprs("count(*) AS popularity"))
    ranked = materialize(
        Timeline.of(
            materialize(join_skewed_to_aggregate(members, frequencies, "src")),
            ["dst"],
            ["popularity", "src"],
        )
        .scan(place=running_count())
        .rows.where("popularity > 1")
        .selectExpr(
            "dst",
            "size",
            "src",
            "size - place + 1 AS rest",
            f"popularity > {_FREQUENT_INPUT_THRESHOLD} AS is_popular",
        )
    )

    def build_signatures(
        side: str, min_ratio: Fraction, single_filter: str, pair_filter: str
    ) -> DataFrame:
        """Build one- and two-input signatures; ``rest`` is the maximum overlap if the signature is the first match."""
        prefix = ranked.where(_ratio_at_least_expr("rest", min_ratio, "size"))
        extended_prefix = ranked.where(
            f"{pair_filter} AND {_ratio_at_least_expr('rest + 1', min_ratio, 'size')}"
        )
        input_pairs = prefix.where(pair_filter).join(
            extended_prefix.selectExpr("dst", "src AS second", "rest AS later"), "dst"
        )
        return (
            prefix.where(single_filter)
            .selectExpr("src", "src", "dst", "size", "rest")
            .union(
                input_pairs.where("later < rest").selectExpr(
                    "src", "second", "dst", "size", "later + 1"
                )
            )
            .toDF("src", "second", side, f"size_{side}", f"rest_{side}")
        )

    needs_pair_expr = f"is_popular AND size <= {_SMALL_SET_SIZE} AND NOT {_ratio_at_least_expr('1', 2 * min_overlap_ratio, 'size')}"
    smaller_set_signatures = build_signatures(
        "a", 2 * min_overlap_ratio, f"NOT ({needs_pair_expr})", needs_pair_expr
    )
    larger_set_signatures = build_signatures(
        "b",
        threshold,
        "true",
        f"is_popular AND {_ratio_at_least_expr(str(_SMALL_SET_SIZE), threshold, 'size')}",
    )
    return (
        smaller_set_signatures.join(larger_set_signatures, ["src", "second"])
        .where("size_a < size_b OR size_a = size_b AND a < b")
        .where(
            _ratio_at_least_expr(
                "least(rest_a, rest_b, size_b - 1)",
                min_overlap_ratio,
                "size_a + size_b",
            )
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _ratio_at_least_expr(
    numerator_expr: str, min_ratio: Fraction, denominator_expr: str
) -> str:
    return f"(({numerator_expr}) * {min_ratio.denominator}BD >= ({denominator_expr}) * {min_ratio.numerator}BD)"

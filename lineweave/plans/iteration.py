"""Iterative joins that run to convergence, truncating lineage after every pass.

The graph algorithms propagate only changed rows, and do so for several hops before merging them into
the full state. The state is therefore shuffled and written once per pass rather than once per hop.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from lineweave.functions import exprs
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import materialize, materialize_as_table, release_tables

HOPS_PER_PASS = 4

# BFS bitmask layout: each `start` index maps to a row and to one bit of a non-negative long.
STARTS_PER_ROW = 63
STARTS_PER_WAVE = 1024 * STARTS_PER_ROW
START_ROW = f"start - pmod(start, {STARTS_PER_ROW})"
START_BIT = f"shiftleft(1L, int(pmod(start, {STARTS_PER_ROW})))"

Step = Callable[[DataFrame], DataFrame]


def iterate(
    state: DataFrame, step: Step, unfinished: str, keep: Step = materialize_as_table
) -> DataFrame:
    """Apply ``step`` while any row matches ``unfinished``, materializing each state with ``keep``."""
    state = keep(state)
    while not state.where(unfinished).isEmpty():
        state, previous_state = keep(step(state)), state
        release_tables(previous_state)
    return state


def propagate(
    seeds: DataFrame,
    edges: DataFrame,
    carry: str = "value",
    when: str = "true",
    merge: str = "min(value)",
) -> DataFrame:
    """Propagate values along edges until they converge, for many origins at once.

    ``seeds`` and the result have one ``value`` per ``origin`` and ``node``. For each edge that matches
    ``when``, the expression ``carry`` is sent from ``src`` to ``dst``; both expressions may reference
    other edge columns. The ``merge`` aggregate must be idempotent, as it may receive duplicate values.
    """

    def step(state: DataFrame) -> DataFrame:
        messages = reduce(
            DataFrame.union,
            _expand_frontiers(state.where("changed"), edges, carry, when, merge),
        )
        return (
            state.selectExpr("origin", "node", "value", "value AS known")
            .union(messages.selectExpr("*", "NULL"))
            .groupBy("origin", "node")
            .agg(*exprs(f"{merge} AS value", "max(known) AS known"))
            .selectExpr("origin", "node", "value", "NOT value <=> known AS changed")
        )

    initial_state = seeds.selectExpr("origin", "node", "value", "true AS changed")
    return iterate(initial_state, step, unfinished="changed", keep=materialize).drop(
        "changed"
    )


def breadth_first_search(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source BFS from ``starts``, each a ``node`` with a unique zero-based ``start`` index.

    Consecutive indices are packed into one bitmask per row (Then et al., 2014), so overlapping
    searches share work. In the result, each bit ``i`` set in ``bits`` means that the shortest path
    from start ``origin + i`` to ``node`` has ``hops`` edges.
    """
    # at_0 is the bitmask of starts that visited the node before this pass; at_n, of those reaching it at hop n.
    hops = range(HOPS_PER_PASS + 1)
    hop_masks = exprs(
        *(f"bit_or(IF(hop = {hop}, value, 0)) AS at_{hop}" for hop in hops)
    )
    visited_masks = [" | ".join(f"at_{i}" for i in range(hop + 1)) for hop in hops]
    first_visit_masks = [f"at_{hop} & ~({visited_masks[hop - 1]})" for hop in hops[1:]]

    seeds = starts.selectExpr(f"{START_ROW} AS origin", "node", f"{START_BIT} AS value")
    state = materialize(seeds.selectExpr("*", "value AS seen"))
    levels = [state.selectExpr("origin", "node", "0 AS hops", "value AS bits")]
    while not state.where("value != 0").isEmpty():
        frontiers = _expand_frontiers(
            state.where("value != 0"), edges, "value", "true", "bit_or(value)"
        )
        # Prune the visited state of finished searches, which is no longer needed.
        if len(levels) > 1:
            state = join_skewed_to_aggregate(
                state,
                state.where("value != 0").select("origin").distinct(),
                "origin",
                "left_semi",
            )
        hop_dfs = [state.selectExpr("origin", "node", "seen AS value"), *frontiers]
        state = materialize(
            reduce(
                DataFrame.union,
                (
                    hop_df.selectExpr("*", f"{hop} AS hop")
                    for hop, hop_df in enumerate(hop_dfs)
                ),
            )
            .groupBy("origin", "node")
            .agg(*hop_masks)
            .selectExpr(
                "*", f"{first_visit_masks[-1]} AS value", f"{visited_masks[-1]} AS seen"
            )
        )
        first_hop = (len(levels) - 1) * HOPS_PER_PASS + 1
        discovered = state.selectExpr(
            "origin",
            "node",
            f"posexplode(array({', '.join(first_visit_masks)})) AS (hop, bits)",
        )
        levels.append(
            discovered.where("bits != 0").selectExpr(
                "origin", "node", f"{first_hop} + hop", "bits"
            )
        )
    return reduce(DataFrame.union, levels)


def search_in_batches(
    starts: DataFrame, edges: DataFrame, describe: Step, add_up: Step
) -> DataFrame:
    """Aggregate ``breadth_first_search`` results in batches of ``STARTS_PER_WAVE`` starts to bound state size.

    ``describe`` maps each batch's result to rows that ``add_up`` aggregates with the running totals.
    """
    totals = None
    for offset in range(0, max(starts.count(), 1), STARTS_PER_WAVE):
        batch_result = describe(
            breadth_first_search(
                starts.where(
                    f"start >= {offset} AND start < {offset + STARTS_PER_WAVE}"
                ),
                edges,
            )
        )
        totals = add_up(
            batch_result
            if totals is None
            else batch_result.unionByName(materialize(totals))
        )
    return totals


def explode_starts(levels: DataFrame) -> DataFrame:
    """Explode the bitmasks from ``breadth_first_search`` into one row per ``start``."""
    # The index of the n-th set bit is the number of binary digits to its right.
    return levels.selectExpr(
        "*", "bin(bits) AS digits", "explode(sequence(1, bit_count(bits))) AS nth"
    ).selectExpr(
        "origin + octet_length(substring_index(digits, '1', -nth)) AS start",
        "node",
        "hops",
    )


def _expand_frontiers(
    frontier: DataFrame, edges: DataFrame, carry: str, when: str, merge: str
) -> list[DataFrame]:
    """Return the frontier (origin, node, value) after each hop of one pass."""
    edges = edges.withColumnRenamed("src", "node")
    merge_exprs = exprs(f"{merge} AS value")
    frontiers = []
    for hops_left in reversed(range(HOPS_PER_PASS)):
        frontier = (
            frontier.join(edges, "node")
            .where(when)
            .selectExpr("origin", "dst AS node", f"{carry} AS value")
        )
        if hops_left:
            frontier = frontier.groupBy("origin", "node").agg(*merge_exprs)
        frontiers.append(frontier)
    return frontiers

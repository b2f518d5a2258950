"""Compare the graph operators with brute-force results on topologies missing from the sample data."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from lineweave.operators import reach, similarity, structure
from lineweave.operators.graph import DatasetGraph
from lineweave.plans import iteration
from lineweave.plans.staging import get_checkpoint_folder
from lineweave.sources.warehouse import glob_paths
from tests.compare import to_sorted_rows
from tests.estate import make_df


def name(node: int) -> str:
    return f"{node:06d}"


def build_graph(spark, edges) -> DatasetGraph:
    schema = "input_type string, input_qn string, output_type string, output_qn string"
    return DatasetGraph(
        make_df(spark, schema, [("t", name(a), "t", name(b)) for a, b in edges])
    )


def compute_distances(edges) -> dict[int, dict[int, int]]:
    successors = defaultdict(set)
    for a, b in edges:
        successors[a].add(b)
    distances = {}
    for start in {node for edge in edges for node in edge}:
        distances[start], queue = {start: 0}, [start]
        for node in queue:
            for successor in successors[node] - distances[start].keys():
                distances[start][successor] = distances[start][node] + 1
                queue.append(successor)
    return distances


@pytest.fixture(scope="module")
def tangle(spark):
    """Return a graph (sparse random edges, a 30-node cycle, a chain of 2-node cycles) and its distances."""
    rng = random.Random(5)
    edges = {tuple(rng.sample(range(150), 2)) for _ in range(190)}
    edges |= set(pairwise([*range(200, 230), 200]))
    edges |= set(pairwise(range(300, 324))) | {(n + 1, n) for n in range(300, 324, 2)}
    return build_graph(spark, edges), compute_distances(edges)


def test_transitive_closure_matches_brute_force(tangle):
    graph, hops = tangle
    expected = [(name(a), name(b), d) for a in hops for b, d in hops[a].items() if d]
    assert to_sorted_rows(
        reach.compute_transitive_closure(graph), "source_qn", "target_qn", "hops"
    ) == sorted(expected)


def test_strongly_connected_components_match_brute_force(tangle):
    graph, hops = tangle
    sccs = {a: [b for b in hops[a] if a in hops[b]] for a in hops}
    expected = [
        (name(a), name(min(scc)), len(scc)) for a, scc in sccs.items() if len(scc) > 1
    ]
    result = structure.name_groups(
        structure.find_strongly_connected_components(graph), graph.nodes, "loop"
    )
    assert to_sorted_rows(result, "qualified_name", "loop_qn", "loop_size") == sorted(
        expected
    )


def test_marked_sources_can_span_multiple_bitmask_words_and_batches(
    tangle, monkeypatch
):
    monkeypatch.setattr(iteration, "STARTS_PER_WAVE", 100)
    graph, hops = tangle
    marked = [node for node in hops if node < 140]
    source_distances = {
        node: [hops[source][node] for source in marked if node in hops[source]]
        for node in hops
    }
    expected = [
        (name(node), min(distances), len(distances))
        for node, distances in source_distances.items()
        if distances
    ]
    downstream = reach.find_downstream_of_marked(
        graph, graph.nodes.where(f"qualified_name < '{name(140)}'")
    )
    assert to_sorted_rows(
        downstream, "qualified_name", "hops", "n_marked_sources"
    ) == sorted(expected)


def test_roots_with_identical_successors_are_counted_separately(spark, monkeypatch):
    monkeypatch.setattr(iteration, "STARTS_PER_WAVE", 100)
    rng = random.Random(9)
    edges = {tuple(rng.sample(range(40), 2)) for _ in range(60)}
    edges |= {
        (root, target)
        for root in range(100, 500)
        for target in rng.sample(range(40), rng.choice([1, 1, 2]))
    }
    hops = compute_distances(edges)
    targets = {target for _, target in edges}
    upstream = {
        node: [
            (hops[root][node], root)
            for root in hops.keys() - targets
            if node in hops[root]
        ]
        for node in targets
    }
    expected = [
        (name(node), len(roots), min(roots)[0], max(roots)[0], name(min(roots)[1]))
        for node, roots in upstream.items()
    ]
    assert to_sorted_rows(
        reach.summarize_root_sources(build_graph(spark, edges)).drop(
            "type_name", "root_type"
        )
    ) == sorted(expected)


def test_blast_radius_is_exact_at_low_cardinality(tangle):
    graph, hops = tangle
    estimates = to_sorted_rows(
        reach.estimate_blast_radius(graph), "qualified_name", "approx_downstream"
    )
    assert estimates == sorted((name(a), len(hops[a]) - 1) for a in hops)


def test_blast_radius_through_hub_is_estimated_without_enumerating_pairs(spark):
    edges = [(n, 0) for n in range(1, 300)] + [(0, n) for n in range(1000, 31_000)]
    estimates = reach.estimate_blast_radius(build_graph(spark, edges)).where(
        "n_direct > 0"
    )
    assert [row[0] for row in to_sorted_rows(estimates, "approx_downstream")] == [
        pytest.approx(30_000, rel=0.1)
    ] * 300


def test_finds_connected_components_of_long_chains(spark):
    graph = build_graph(spark, [(n, n + 1) for n in range(19_999) if n != 4999])
    result = structure.name_groups(
        structure.find_connected_components(graph.edges), graph.nodes, "component"
    )
    assert to_sorted_rows(
        result.select("component_qn", "component_size").distinct()
    ) == [(name(0), 5000), (name(5000), 15_000)]


@pytest.mark.parametrize(
    "threshold, min_inputs", [("0.75", 3), ("0.3333333333333334", 1)]
)
def test_similar_input_sets_match_brute_force_jaccard(spark, threshold, min_inputs):
    rng = random.Random(11)
    inputs = {
        100 + n: {0, *rng.sample(range(1, 11), rng.randrange(1, 9))} for n in range(120)
    }
    graph = build_graph(
        spark,
        [(source, target) for target, sources in inputs.items() for source in sources],
    )
    expected = [
        (name(a), name(b), len(x & y))
        for (a, x), (b, y) in combinations(inputs.items(), 2)
        if min(len(x), len(y)) >= min_inputs
        and len(x & y) >= Fraction(threshold) * len(x | y)
    ]
    result = similarity.find_similar_input_sets(graph, Fraction(threshold), min_inputs)
    assert to_sorted_rows(result, "qn_a", "qn_b", "n_shared") == expected


def test_candidate_pairs_of_small_sets_share_at_least_two_tables(spark):
    rng = random.Random(2)
    input_sets = list(
        {frozenset(rng.sample(range(200), 3 + n % 2)) for n in range(20_000)}
    )
    members = [
        (set_id, len(tables), table)
        for set_id, tables in enumerate(input_sets)
        for table in tables
    ]
    pairs = to_sorted_rows(
        similarity.generate_candidate_pairs(
            make_df(spark, "dst long, size long, src long", members), Fraction(3, 4)
        )
    )
    assert 0 < len(pairs) < 2 * len(input_sets) and all(
        len(input_sets[a] & input_sets[b]) >= 2 for a, b, *_ in pairs
    )


def test_view_chain_intermediate_state_never_exceeds_result_size(spark, monkeypatch):
    states, materialize = [], iteration.materialize
    monkeypatch.setattr(
        iteration,
        "materialize",
        lambda df: states.append(materialize(df)) or states[-1],
    )
    schema = "view_type string, view_qn string, source_type string, source_qn string, source_is_view boolean"
    bases = reach.resolve_view_base_datasets(
        make_df(
            spark, schema, [("t", name(n + 1), "t", name(n), n > 0) for n in range(12)]
        )
    )
    assert to_sorted_rows(bases, "view_qn", "base_qn", "depth") == [
        (name(n), name(0), n) for n in range(1, 13)
    ]
    assert max(state.count() for state in states) == 12


def test_co_reads_count_wide_statement_without_pair_explosion(spark):
    statements = {
        "all": range(50_000),
        "wide": range(300),
        "pair": [0, 49_999],
        "again": [0, 49_999],
    }
    statements |= {f"single{n}": [n] for n in range(50_000)}
    reads = [
        (statement, "t", name(table))
        for statement, tables in statements.items()
        for table in tables
    ]
    pairs = similarity.find_co_read_datasets(
        make_df(
            spark, "process_qn string, type_name string, qualified_name string", reads
        )
    )
    expected = [(name(a), name(b), 2) for a, b in combinations(range(300), 2)] + [
        (name(0), name(49_999), 3)
    ]
    assert to_sorted_rows(pairs, "qn_a", "qn_b", "n_both") == sorted(expected)


def test_component_algorithms_clean_up_scratch_tables(spark):
    graph = build_graph(spark, [(0, 1), (1, 0), (1, 2)])
    scratch_glob = f"{get_checkpoint_folder(spark)}/lineweave-*"
    paths_before = glob_paths(spark, scratch_glob)
    sccs = structure.find_strongly_connected_components(graph)
    components = structure.find_connected_components(graph.edges)
    assert glob_paths(spark, scratch_glob) == paths_before
    assert (sccs.count(), components.count()) == (2, 3)

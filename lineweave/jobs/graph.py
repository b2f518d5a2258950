"""Jobs that traverse and analyze the dataset graph."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from lineweave.jobs.inputs import Inputs
from lineweave.operators import (
    definitions,
    mentions,
    processes,
    reach,
    similarity,
    structure,
)
from lineweave.operators.executions import filter_by_verdict
from lineweave.operators.graph import DatasetGraph
from lineweave.operators.provenance import IS_WRITE
from lineweave.sources.warehouse import Warehouse


def lineage_closure(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the transitive closure: every (upstream, downstream) pair of distinct datasets and their distance."""
    return Warehouse(spark, output_dir).publish(
        lineage_closure=reach.compute_transitive_closure(
            Inputs(spark, input_dir).graph()
        )
    )


def trace_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace upstream or downstream lineage for each request, returning the path to every dataset reached."""
    inputs = Inputs(spark, input_dir)
    return reach.trace(inputs.graph(), inputs["trace_requests"])


def bad_data_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace bad data downstream, following only runs that ended after their input was tainted."""
    inputs = Inputs(spark, input_dir)
    return reach.propagate_taint(
        DatasetGraph(inputs.lineage_edges()), inputs["trace_requests"]
    )


def sensitive_data_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all datasets, including exports, downstream of tables with the property ``sensitive=true``."""
    inputs = Inputs(spark, input_dir)
    sensitive_tables = inputs["catalog_tables"].where(
        "properties['sensitive'] = 'true'"
    )
    return reach.find_downstream_of_marked(
        inputs.graph(),
        definitions.get_snapshot_names(sensitive_tables, inputs["app_settings"]),
    )


def root_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the types and upstream depth of each derived dataset's root sources."""
    return reach.summarize_root_sources(Inputs(spark, input_dir).graph())


def approx_blast_radius(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of downstream dependents per dataset without computing the transitive closure."""
    return reach.estimate_blast_radius(Inputs(spark, input_dir).graph())


def dead_end_datasets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find tables that are still written to but feed no queries or exports."""
    inputs = Inputs(spark, input_dir)
    datasets = inputs.process_datasets("ended_at")
    graph = DatasetGraph(processes.lineage_edges(datasets).select(*processes.EDGE_KEY))
    queried_datasets = mentions.get_input_datasets(
        filter_by_verdict(inputs.runs, "read_only"), inputs["plan_nodes"]
    )
    return reach.find_dead_end_tables(graph, datasets.where(IS_WRITE), queried_datasets)


def view_base_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively resolve views to their base datasets."""
    inputs = Inputs(spark, input_dir)
    return reach.resolve_view_base_datasets(
        processes.get_view_sources(inputs.runs, inputs["plan_nodes"])
    )


def lineage_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cycles that span multiple processes, labeling each with the dataset that sorts first."""
    graph = Inputs(spark, input_dir).graph()
    return structure.name_groups(
        structure.find_strongly_connected_components(graph), graph.nodes, "loop"
    )


def lineage_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of the dataset graph, which can be migrated independently."""
    graph = Inputs(spark, input_dir).graph()
    return structure.name_groups(
        structure.find_connected_components(graph.edges), graph.nodes, "component"
    )


def rebuild_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each dataset's topological level so that a backfill can rebuild it after all its dependencies."""
    return structure.compute_topological_levels(Inputs(spark, input_dir).graph())


def dataset_importance(
    spark: SparkSession, input_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Rank datasets by their direct and transitive dependents using reverse PageRank."""
    return structure.compute_reverse_pagerank(
        Inputs(spark, input_dir).graph(), damping, iterations
    )


def similar_datasets(
    spark: SparkSession, input_dir: str, threshold: float = 0.75, min_inputs: int = 3
) -> DataFrame:
    """Find dataset pairs with nearly identical input sets, which may indicate duplicated work."""
    return similarity.find_similar_input_sets(
        Inputs(spark, input_dir).graph(), Fraction(str(threshold)), min_inputs
    )

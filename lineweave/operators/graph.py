"""Dataset lineage graph, using numeric node IDs instead of names to reduce shuffle size in each iteration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lineweave.functions import exprs
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators.processes import EDGE_KEY, INPUT_KEY, OUTPUT_KEY
from lineweave.plans.staging import materialize
from lineweave.plans.timeline import with_global_index


class DatasetGraph:
    """A graph of ``nodes`` (node, type_name, qualified_name, n_inputs, n_outputs) and ``edges`` (src, dst).

    Built from deduplicated lineage edges. Any additional columns are preserved on ``edges``.
    """

    def __init__(self, lineage: DataFrame):
        distinct_edges = materialize(lineage.distinct())
        endpoints = distinct_edges.selectExpr(
            "stack(2, input_type, input_qn, true, output_type, output_qn, false)"
        )
        degrees = exprs(
            "count_if(NOT feeds) AS n_inputs", "count_if(feeds) AS n_outputs"
        )
        self.nodes = assign_node_ids(
            endpoints.toDF(*ENTITY_KEY_COLUMNS, "feeds")
            .groupBy(*ENTITY_KEY_COLUMNS)
            .agg(*degrees)
        )
        node_ids = self.nodes.select("node", *ENTITY_KEY_COLUMNS)
        indexed_edges = distinct_edges.join(
            node_ids.toDF("src", *INPUT_KEY), INPUT_KEY
        ).join(node_ids.toDF("dst", *OUTPUT_KEY), OUTPUT_KEY)
        self.edges = materialize(indexed_edges.drop(*EDGE_KEY))


def assign_node_ids(datasets: DataFrame) -> DataFrame:
    """Assign ``node`` IDs to distinct datasets, ordered by qualified name, then type."""
    return with_global_index(datasets, ["qualified_name", "type_name"], "node")


def with_dataset_names(
    df: DataFrame, nodes: DataFrame, **output_columns: Sequence[str]
) -> DataFrame:
    """For each given node ID column, add the dataset's type and qualified name under the given pair of aliases."""
    for id_column, aliases in output_columns.items():
        df = df.join(
            nodes.select("node", *ENTITY_KEY_COLUMNS).toDF(id_column, *aliases),
            id_column,
        )
    return df


def with_reversed_edges(edges: DataFrame) -> DataFrame:
    """Add reversed edges on complemented IDs (``~node``), so that one loop can traverse both directions."""
    return edges.selectExpr("stack(2, src, dst, ~dst, ~src) AS (src, dst)")

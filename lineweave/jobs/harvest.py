"""Jobs that extract lineage from completed executions and their query plans."""

from pyspark.sql import DataFrame, SparkSession

from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.jobs.inputs import Inputs
from lineweave.operators import (
    datasets,
    definitions,
    mentions,
    plan_nodes,
    processes,
    quarantine,
    renames,
)
from lineweave.operators.executions import prune_command_runs
from lineweave.operators.messages import LINEAGE_SCHEMA, lineage_messages
from lineweave.plans.staging import (
    run_concurrently,
    materialize_as_table,
    scratch_scope,
)
from lineweave.sources.sinks import JsonLinesSink, Sink, drain_outbox
from lineweave.sources.warehouse import Warehouse


def lineage_edges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source-to-target lineage edges of each process, and quarantine records that fail extraction."""
    inputs = Inputs(spark, input_dir)
    with scratch_scope(spark):
        nodes = inputs["plan_nodes"]
        runs = materialize_as_table(prune_command_runs(inputs.runs))
        return Warehouse(spark, output_dir).publish(
            lineage_edges=processes.extract_lineage_edges(runs, nodes),
            harvest_quarantine=quarantine.harvest_quarantine(runs, nodes),
        )


def dataset_edges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dataset graph, with the process count and time range of each source-to-target edge."""
    edges = processes.dataset_edges(Inputs(spark, input_dir).lineage_edges())
    return Warehouse(spark, output_dir).publish(dataset_edges=edges)


def lineage_under_current_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the dataset graph using each table's latest name, so that renames don't break lineage."""
    inputs = Inputs(spark, input_dir)
    refs = processes.get_process_references(
        inputs.runs, inputs["plan_nodes"], "ended_at"
    )
    resolved_refs = mentions.resolve_dataset_names(
        renames.apply_final_table_names(refs, inputs.events)
    )
    roles = processes.assign_roles(resolved_refs, "process_qn")
    return processes.dataset_edges(
        processes.lineage_edges(roles, processes.get_process_spans(inputs.runs))
    )


def process_entities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a 'spark_process' entity for each write statement, and return the stored entities formatted as text."""
    inputs = Inputs(spark, input_dir)
    roles = processes.get_process_roles(inputs.runs, inputs["plan_nodes"])
    entity_table = Warehouse(spark, output_dir).table(
        "process_entities", ENTITY_KEY_COLUMNS
    )
    entity_table.upsert(processes.process_entities(inputs.runs, roles))
    return processes.format_for_display(entity_table.read())


def dataset_entities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert full entities for all referenced datasets, plus crawled tables' databases and storage descriptors."""
    warehouse = Warehouse(spark, output_dir)
    entity_table = warehouse.table("dataset_entities", ENTITY_KEY_COLUMNS)
    with scratch_scope(spark):
        entity_table.upsert(_dataset_entities(Inputs(spark, input_dir)))
    warehouse.publish(
        dataset_relations=definitions.explode_relations(entity_table.read())
    )
    return datasets.attributes_as_text(entity_table.read()).selectExpr(
        *ENTITY_KEY_COLUMNS, "inline(texts)"
    )


def publish_lineage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Publish each process exactly once, bundled with all the entities it depends on (JSON Lines by default).

    A process is sent when first seen; later updates are not republished. Returns the contents of the
    JSON directory, or the outbox if ``sink`` is given.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    outbox = warehouse.table("lineage_outbox", options={"compression": "zstd"})
    with scratch_scope(spark):
        new_runs = (
            inputs.runs.join(outbox.read(), "process_qn", "left_anti")
            if outbox.numbers
            else inputs.runs
        )
        roles, entities = run_concurrently(
            spark,
            lambda: materialize_as_table(
                processes.get_process_roles(new_runs, inputs["plan_nodes"])
            ),
            lambda: materialize_as_table(_dataset_entities(inputs)),
        )
        outbox.append(
            lineage_messages(
                processes.process_entities(new_runs, roles), roles, entities
            )
        )
    json_sink = JsonLinesSink(
        spark, f"{warehouse.folder}/lineage_messages", LINEAGE_SCHEMA
    )
    drain_outbox(outbox, sink or json_sink)
    return outbox.read() if sink else json_sink.read()


def process_datasets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each statement's inputs and outputs across its nested executions, marking cyclic outputs 'discarded'."""
    inputs = Inputs(spark, input_dir)
    return processes.process_datasets(
        inputs.runs, inputs["plan_nodes"], "started_at", "ended_at"
    )


def execution_triage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each execution's lineage extraction verdict, whether it is tracked, and its parent statement."""
    return (
        Inputs(spark, input_dir)
        .runs.selectExpr("execution_id", "verdict", "tracked", "process_qn")
        .distinct()
    )


def execution_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tables, views, files, JDBC tables and HBase tables read by each tracked execution."""
    inputs = Inputs(spark, input_dir)
    return mentions.get_input_datasets(inputs.runs, inputs["plan_nodes"]).distinct()


def execution_outputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the output datasets of each write command execution, before cycles are removed."""
    return mentions.get_output_datasets(
        Inputs(spark, input_dir).runs, "command"
    ).distinct()


def created_table_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each created table's crawled definition, falling back to the definition in its create statement."""
    inputs = Inputs(spark, input_dir)
    return definitions.get_created_tables(inputs.runs, inputs["catalog_tables"]).drop(
        *definitions.TABLE_KEY, "ended_at"
    )


def directory_export_descriptors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each export directory with the format and options of its latest export."""
    return definitions.get_directory_exports(Inputs(spark, input_dir).runs)


def view_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the direct sources of each persisted view's current definition."""
    inputs = Inputs(spark, input_dir)
    return processes.get_view_sources(inputs.runs, inputs["plan_nodes"])


def custom_rule_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract lineage using the ``custom_rules`` table for commands that have no built-in rule."""
    inputs = Inputs(spark, input_dir)
    return processes.get_custom_rule_datasets(
        inputs.runs, inputs["plan_nodes"], inputs["custom_rules"]
    )


def output_nodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the plan nodes that may contain a command: leaves, write nodes and union branches."""
    return plan_nodes.find_output_nodes(Inputs(spark, input_dir)["plan_nodes"])


def plan_feed_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find executions with a missing or malformed plan, whose lineage may be incomplete."""
    inputs = Inputs(spark, input_dir)
    return plan_nodes.find_plan_defects(inputs["executions"], inputs["plan_nodes"])


def harvest_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records skipped during lineage extraction with their reasons, plus counts by reason."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    quarantined = warehouse.publish(
        harvest_quarantine=quarantine.harvest_quarantine(
            inputs.runs, inputs["plan_nodes"]
        )
    )
    warehouse.publish(harvest_quarantine_counts=quarantine.count_by_reason(quarantined))
    return quarantined


def _dataset_entities(inputs: Inputs) -> DataFrame:
    resolved_refs = mentions.resolve_dataset_names(
        processes.get_process_references(inputs.runs, inputs["plan_nodes"], "ended_at")
    )
    latest_refs = datasets.last_mentions(
        resolved_refs.selectExpr("*", "ended_at AS changed_at")
    )
    tables = inputs["catalog_tables"]
    dependencies = datasets.table_dependencies(
        latest_refs, inputs["catalog_databases"], tables
    )
    return datasets.dataset_entities(latest_refs, inputs.runs, tables).unionByName(
        dependencies
    )

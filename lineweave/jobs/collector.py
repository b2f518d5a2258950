"""Top-level jobs that combine multiple feeds."""

from pyspark.sql import DataFrame, SparkSession

from lineweave.functions.entities import ENTITY_BODY_COLUMNS, ENTITY_KEY_COLUMNS
from lineweave.jobs.inputs import Inputs
from lineweave.operators import (
    catalog_events,
    catalog_state,
    collection,
    definitions,
    mentions,
    processes,
    quarantine,
)
from lineweave.operators.executions import prune_command_runs
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import (
    run_concurrently,
    materialize_as_table,
    scratch_scope,
)
from lineweave.sources.warehouse import Warehouse


def collect_all_entities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``entities``, ``relations``, ``lineage_edges`` and ``quarantine`` from the execution and catalog feeds.

    All inputs are validated before anything is written, and each table is replaced atomically, so an
    interrupted job is safe to rerun.
    """
    inputs = Inputs(spark, input_dir)
    runs = inputs.runs
    plan_nodes = inputs["plan_nodes"]
    events = inputs.events
    databases = inputs["catalog_databases"]
    tables = inputs["catalog_tables"]
    crawled_defs = catalog_state.get_crawled_definitions(databases, tables)

    def extract_lineage() -> tuple[DataFrame, DataFrame, DataFrame]:
        staged = materialize_as_table(prune_command_runs(runs))
        refs = mentions.resolve_dataset_names(
            processes.get_process_references(staged, plan_nodes, "ended_at")
        )
        refs = materialize_as_table(
            refs.drop("catalog_mode", "cluster_name", "default_fs", "working_dir")
        )
        return (
            staged,
            refs,
            collection.get_observed_datasets(
                refs, staged, processes.get_process_spans(staged), tables
            ),
        )

    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark):
        (command_runs, resolved_refs, observed_datasets), replay = run_concurrently(
            spark,
            extract_lineage,
            lambda: catalog_state.CatalogReplay(
                catalog_events.derive_all_changes(events, databases, tables)
            ),
        )
        roles = processes.assign_roles(resolved_refs, "process_qn")
        created_tables = collection.get_observed_created_tables(
            definitions.get_created_tables(command_runs, tables), crawled_defs
        )
        entities = collection.merge_entity_sources(
            from_catalog=catalog_state.enrich_entities(replay.entities(), crawled_defs),
            sightings=[created_tables, observed_datasets],
            processes=processes.process_entities(runs, roles),
            changes=replay.changes,
        )
        quarantined = quarantine.harvest_quarantine(command_runs, plan_nodes)
        published = warehouse.publish(
            entities=entities,
            lineage_edges=processes.lineage_edges(
                roles, processes.get_process_spans(command_runs)
            ),
            quarantine=quarantine.build_combined_quarantine(
                quarantined, catalog_events.get_rejected_events(events)
            ),
        )
    warehouse.publish(relations=definitions.explode_relations(published))
    return published.drop(*ENTITY_BODY_COLUMNS)


def combined_dataset_edges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    stock_logs: bool = False,
) -> DataFrame:
    """Write one dataset graph covering applications that report executions and those that only provide event logs."""
    inputs = Inputs(spark, input_dir, log_dir)
    with scratch_scope(spark):
        # Exclude logs from applications that also report executions to avoid double-counting their statements.
        inputs.log = join_skewed_to_aggregate(
            inputs.log,
            inputs["executions"].select("app_id").distinct(),
            "app_id",
            "left_anti",
        )
        reported_edges = inputs.lineage_edges().selectExpr("*", "false AS logged")
        edges = reported_edges.unionByName(
            inputs.logged_edges(stock_logs).selectExpr("*", "true AS logged")
        )
        graph = processes.dataset_edges(edges, "count_if(logged) AS n_from_logs")
        return Warehouse(spark, output_dir).publish(combined_dataset_edges=graph)

"""Jobs that derive entity changes and current entity state from catalog (DDL) events."""

from pyspark.sql import DataFrame, SparkSession

from lineweave.functions import exprs, tables
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.jobs.inputs import Inputs
from lineweave.operators import catalog_events, catalog_state, renames
from lineweave.operators.catalog_state import CatalogReplay
from lineweave.operators.definitions import DATABASE_KEY, TABLE_KEY
from lineweave.operators.messages import MESSAGE_SCHEMA, new_messages
from lineweave.plans.staging import materialize
from lineweave.sources.sinks import JsonLinesSink, Sink, drain_outbox
from lineweave.sources.warehouse import Warehouse

CHANGE_COLUMNS = [
    "event_id",
    "type_name",
    "ts",
    "op",
    "qualified_name",
    "new_qualified_name",
    "name",
    "owner",
]
ENTITY_COLUMNS = [
    *ENTITY_KEY_COLUMNS,
    "name",
    "owner",
    "saved_event_id",
    "changed_event_id",
    "changed_at",
]


def catalog_event_triage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify catalog events, normalize their identifiers, and write counts by event type and verdict."""
    events = Inputs(spark, input_dir).events
    audit = events.groupBy("event", "verdict").agg(
        *exprs("count(DISTINCT event_id) AS n_events")
    )
    Warehouse(spark, output_dir).publish(catalog_event_audit=audit)
    return events.selectExpr(
        "event_id", "verdict", *TABLE_KEY, "new_table_name"
    ).distinct()


def catalog_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the entity save, update and delete operations derived from catalog events."""
    inputs = Inputs(spark, input_dir)
    published = Warehouse(spark, output_dir).publish(
        catalog_changes=_get_enriched_changes(inputs),
        catalog_quarantine=catalog_events.get_rejected_events(inputs.events),
    )
    return published.selectExpr(*CHANGE_COLUMNS)


def catalog_entities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final state of databases, tables and storage descriptors after replaying all events and renames."""
    inputs = Inputs(spark, input_dir)
    crawled_defs = catalog_state.get_crawled_definitions(
        inputs["catalog_databases"], inputs["catalog_tables"]
    )
    replay = CatalogReplay(
        catalog_events.derive_entity_changes(inputs.events, inputs["catalog_tables"])
    )
    published = Warehouse(spark, output_dir).publish(
        catalog_entities=catalog_state.enrich_entities(replay.entities(), crawled_defs),
        rename_collisions=replay.collisions(),
    )
    return published.selectExpr(*ENTITY_COLUMNS)


def publish_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Publish each entity change exactly once as a message with a key and sequence number (JSON Lines by default).

    New messages are first committed to an outbox table, so a retried or resumed delivery sends the
    same messages. Returns the contents of the JSON directory, or the outbox if ``sink`` is given.
    """
    changes = _get_enriched_changes(Inputs(spark, input_dir)).drop(*DATABASE_KEY)
    warehouse = Warehouse(spark, output_dir)
    outbox = warehouse.table("change_outbox")
    outbox.append(new_messages(changes, outbox.read() if outbox.numbers else None))
    json_sink = JsonLinesSink(
        spark, f"{warehouse.folder}/change_messages", MESSAGE_SCHEMA
    )
    drain_outbox(outbox, sink or json_sink)
    return outbox.read() if sink else json_sink.read()


def db_drop_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each database drop, with the path entity to delete if the drop had a matching pre-event."""
    inputs = Inputs(spark, input_dir)
    drops = catalog_events.get_database_drops(
        inputs.events, inputs["catalog_databases"]
    )
    return drops.selectExpr("event_id", "db_qn", "prepared", "path_type", "path_qn")


def rename_resolution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each rename to the table's final name, hop count and final status."""
    return renames.resolve_rename_chains(Inputs(spark, input_dir).events).selectExpr(
        "event_id",
        f"{tables.table_qn('db_name', 'old_name')} AS old_qn",
        f"{tables.table_qn('db_name', 'final_name')} AS final_qn",
        "hops",
        "fate",
    )


def rename_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find renames that overwrite a stored table or whose source table is missing."""
    return _replay_table_changes(Inputs(spark, input_dir)).collisions()


def ghost_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orphaned table entities that remain in the store after the table or its database was dropped."""
    inputs = Inputs(spark, input_dir)
    return catalog_state.find_orphaned_tables(
        _replay_table_changes(inputs).tables(), inputs.events
    )


def catalog_reconciliation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile event-derived tables with the crawl, write the unmatched ones, and return a per-database summary."""
    inputs = Inputs(spark, input_dir)
    comparison = materialize(
        catalog_state.compare_with_crawl(
            _replay_table_changes(inputs).tables(), inputs["catalog_tables"]
        )
    )
    Warehouse(spark, output_dir).publish(
        unreconciled_tables=comparison.where("in_store != in_crawl")
    )
    return catalog_state.summarize_reconciliation(comparison)


def _replay_table_changes(inputs: Inputs) -> CatalogReplay:
    return CatalogReplay(
        catalog_events.derive_entity_changes(inputs.events).where(
            "type_name = 'spark_table'"
        )
    )


def _get_enriched_changes(inputs: Inputs) -> DataFrame:
    snapshots = inputs["catalog_databases"], inputs["catalog_tables"]
    changes = catalog_events.derive_all_changes(inputs.events, *snapshots)
    return catalog_state.enrich_changes(
        changes, catalog_state.get_crawled_definitions(*snapshots)
    )

"""Jobs that incrementally update a table from the feeds in an input directory.

The streaming jobs run as backfills: they land the archived feed in a few batches and process each in
turn. To ingest live files, start the classes in ``lineweave.streaming`` on a landing directory.
"""

from pyspark.sql import DataFrame, SparkSession

from lineweave.jobs.catalog import CHANGE_COLUMNS, ENTITY_COLUMNS
from lineweave.jobs.inputs import Inputs
from lineweave.operators import processes, store
from lineweave.sources.warehouse import Warehouse
from lineweave.streaming.base import StreamJob
from lineweave.streaming.catalog import CatalogChanges, CatalogEntities, DdlActivity
from lineweave.streaming.collector import LogCollector
from lineweave.streaming.eventlog import LoggedExecutions, SinkPaths
from lineweave.streaming.ledger import EdgeLedger
from lineweave.streaming.lineage import LineageEdges
from lineweave.streaming.replay import backfill, backfill_logs
from lineweave.streaming.store import StoreUpserts


def incremental_edge_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Merge new executions into the stored dataset graph in weekly batches, resuming from the previous run."""
    inputs = Inputs(spark, input_dir)
    ledger = EdgeLedger(Warehouse(spark, output_dir))
    ledger.merge_weeks(inputs.runs, inputs["plan_nodes"], max_batches)
    if not ledger.edges.numbers:
        return processes.dataset_edges(inputs.lineage_edges()).where("false")
    return ledger.graph()


def stream_lineage_edges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain lineage edges from separate streams of executions and plan nodes."""
    return _backfill(LineageEdges, spark, input_dir, output_dir)


def stream_catalog_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a stream of catalog events to entity changes, tolerating any delay between a drop's two events."""
    return _backfill(CatalogChanges, spark, input_dir, output_dir).selectExpr(
        *CHANGE_COLUMNS
    )


def stream_catalog_entities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current catalog entities from a stream of catalog events, including renames."""
    return _backfill(CatalogEntities, spark, input_dir, output_dir).selectExpr(
        *ENTITY_COLUMNS
    )


def stream_ddl_activity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of saves, renames and drops per database, to detect spikes in DDL activity."""
    return _backfill(DdlActivity, spark, input_dir, output_dir)


def stream_store_upserts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a stream of saves, updates and deletes to the entity store, handling out-of-order and duplicate calls."""
    return store.format_for_display(
        _backfill(StoreUpserts, spark, input_dir, output_dir)
    )


def stream_log_executions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream event logs and write each execution once both its start and end events have arrived."""
    return _backfill(LoggedExecutions, spark, input_dir, output_dir)


def stream_sink_paths(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the sink paths of streaming queries from their progress events."""
    return _backfill(SinkPaths, spark, input_dir, output_dir)


def stream_eventlog_collector(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw event logs as text files into a single store of catalog entities, processes and lineage."""
    warehouse_dir = Warehouse(spark, output_dir).folder
    job = LogCollector(
        Inputs(spark, input_dir),
        f"{warehouse_dir}/landing/{LogCollector.name}",
        warehouse_dir,
    )
    return backfill_logs(job).selectExpr(
        *job.key,
        "attributes.name",
        "nvl(attributes.owner, attributes.currUser) AS owner",
        "changed_at",
        r"array_join(lists.inputs, '\n') AS inputs",
        r"array_join(lists.outputs, '\n') AS outputs",
        "attributes.schemaDesc AS schema_desc",
        "attributes.location",
        *(
            f"get(filter(relations, it -> it.rel = '{rel}'), 0).qualified_name AS {rel}_qn"
            for rel in ("db", "sd")
        ),
    )


def _backfill(
    job: type[StreamJob], spark: SparkSession, input_dir: str, output_dir: str | None
) -> DataFrame:
    warehouse_dir = Warehouse(spark, output_dir).folder
    return backfill(
        job(
            Inputs(spark, input_dir),
            f"{warehouse_dir}/landing/{job.name}",
            warehouse_dir,
        )
    )

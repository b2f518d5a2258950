"""Jobs that report on dataset usage and the order in which processes read and wrote datasets."""

from pyspark.sql import DataFrame, SparkSession

from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.functions.paths import IS_FILE
from lineweave.jobs.inputs import Inputs
from lineweave.operators import health, mentions, provenance, similarity, usage
from lineweave.sources.warehouse import Warehouse


def dataset_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute read, write and user counts and last access times for each dataset."""
    inputs = Inputs(spark, input_dir)
    return usage.compute_dataset_usage(inputs.runs, inputs["plan_nodes"])


def daily_top_datasets(
    spark: SparkSession, input_dir: str, places: int = 10
) -> DataFrame:
    """Return the most frequently read datasets per day and dataset type."""
    inputs = Inputs(spark, input_dir)
    return usage.get_daily_top_datasets(inputs.runs, inputs["plan_nodes"], places)


def unused_tables(
    spark: SparkSession, input_dir: str, idle_days: int = 14
) -> DataFrame:
    """Find deprecation candidates: crawled tables that no tracked query has read recently."""
    inputs = Inputs(spark, input_dir)
    return usage.find_unused_tables(
        inputs.runs, inputs["plan_nodes"], inputs["catalog_tables"], idle_days
    )


def catalog_bypass_reads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find executions that read a table's files directly by path, which table-level lineage does not capture."""
    inputs = Inputs(spark, input_dir)
    return usage.find_catalog_bypass_reads(
        inputs.runs, inputs["plan_nodes"], inputs["catalog_tables"]
    )


def file_handoffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match the files read by statements to the directories written by processes."""
    inputs = Inputs(spark, input_dir)
    return usage.find_file_dependencies(inputs.runs, inputs["plan_nodes"])


def cross_system_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count weekly data flows between storage system types, including all subtotals."""
    return usage.count_cross_system_flows(Inputs(spark, input_dir).lineage_edges())


def tables_read_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of tables read together by multiple statements, to suggest related tables."""
    inputs = Inputs(spark, input_dir)
    reads = mentions.get_input_datasets(inputs.runs, inputs["plan_nodes"], "process_qn")
    return similarity.find_co_read_datasets(reads.where(f"NOT {IS_FILE}"))


def approx_dataset_audience(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches of each dataset's readers, and use them to estimate distinct users and applications."""
    inputs = Inputs(spark, input_dir)
    daily_sketches = usage.build_daily_audience_sketches(
        inputs.runs, inputs["plan_nodes"]
    )
    return usage.estimate_audience(
        Warehouse(spark, output_dir).publish(daily_audience_sketches=daily_sketches)
    )


def approx_duration_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate duration quantiles per command and day."""
    return usage.compute_duration_quantiles(Inputs(spark, input_dir)["executions"])


def run_provenance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the last prior writer of each process input, and the age of the data when it was read."""
    reads = provenance.find_last_writers(
        Inputs(spark, input_dir).process_datasets("started_at", "ended_at")
    )
    return reads.selectExpr(
        "process_qn",
        *ENTITY_KEY_COLUMNS,
        "writer.process_qn AS writer_qn",
        "writer.ended_at AS written_at",
        "age_seconds",
    )


def job_dependencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer dependencies between jobs from their observed reads and writes."""
    return provenance.compute_job_dependencies(
        Inputs(spark, input_dir).process_datasets("started_at", "ended_at", "job")
    )


def stale_datasets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find datasets whose direct inputs have been updated since the dataset was last built."""
    return provenance.find_stale_datasets(
        Inputs(spark, input_dir).process_datasets("ended_at")
    )


def lineage_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect when source tables were added to or removed from a dataset's lineage."""
    return provenance.detect_source_drift(
        Inputs(spark, input_dir).process_datasets("ended_at")
    )


def write_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find concurrent writes to the same dataset by processes from different applications."""
    return provenance.find_write_conflicts(
        Inputs(spark, input_dir).process_datasets("started_at", "ended_at", "app_id")
    )


def vanished_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find tables and views whose last build cannot be rerun because a source has since been dropped or renamed."""
    inputs = Inputs(spark, input_dir)
    return health.find_missing_sources(inputs.runs, inputs["plan_nodes"], inputs.events)


def failed_refreshes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find datasets whose latest writes all failed. Lineage omits these failures, as it only records successful runs."""
    return health.find_failed_refreshes(Inputs(spark, input_dir).runs)

"""Dataset usage metrics: readers, writers, access frequency and access paths."""

from collections.abc import Collection
from itertools import combinations

from pyspark.sql import DataFrame

from lineweave.functions import exprs, paths, times
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators import definitions, mentions
from lineweave.plans.joins import first_per_key, join_innermost_folder
from lineweave.plans.staging import materialize

_DAY = times.utc_date("ended_at")
_SKETCH_LG_SIZE = 12
_QUANTILE_ACCURACY = 1000


def compute_dataset_usage(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Return each dataset's read, write and reader counts, last access times and last writer."""
    extra_columns = ("process_qn", "exec_user", "ended_at")
    reads = (
        mentions.get_input_datasets(runs, plan_nodes, *extra_columns)
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            *exprs(
                "count(DISTINCT process_qn) AS n_reads",
                "count(DISTINCT exec_user) AS n_readers",
                "max(ended_at) AS last_read_at",
            )
        )
    )
    writes = (
        mentions.get_output_datasets(runs, *extra_columns)
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            *exprs(
                "count(DISTINCT process_qn) AS n_writes",
                "max(ended_at) AS last_written_at",
                "max_by(exec_user, struct(ended_at, execution_id)) AS last_writer",
            )
        )
    )
    count_exprs = [
        f"nvl({column}, 0) AS {column}"
        for column in ("n_reads", "n_writes", "n_readers")
    ]
    return reads.join(writes, ENTITY_KEY_COLUMNS, "full").selectExpr(
        *ENTITY_KEY_COLUMNS,
        *count_exprs,
        "last_read_at",
        "last_written_at",
        "last_writer",
    )


def get_daily_top_datasets(
    runs: DataFrame, plan_nodes: DataFrame, top_n: int
) -> DataFrame:
    """Return the most read datasets per day and type. Spark limits each partition to the top N before the shuffle."""
    rank_expr = "row_number() OVER (PARTITION BY day, type_name ORDER BY n_reads DESC, qualified_name)"
    return (
        mentions.get_input_datasets(runs, plan_nodes, "process_qn", "ended_at")
        .groupBy(*exprs(f"{_DAY} AS day", *ENTITY_KEY_COLUMNS))
        .agg(*exprs("count(DISTINCT process_qn) AS n_reads"))
        .selectExpr(
            "day", "type_name", f"{rank_expr} AS place", "qualified_name", "n_reads"
        )
        .where(f"place <= {top_n}")
    )


def find_unused_tables(
    runs: DataFrame, plan_nodes: DataFrame, catalog_tables: DataFrame, idle_days: int
) -> DataFrame:
    """Return the catalog tables that were neither created nor read in the last ``idle_days`` days of the feed."""
    (cutoff,) = runs.selectExpr(
        f"max(unix_micros(ended_at)) - {idle_days * times.DAY_MICROS}"
    ).first()
    cutoff = "NULL" if cutoff is None else f"timestamp_micros({cutoff})"
    last_reads = (
        definitions.resolve_table_references(
            runs.where("tracked"),
            plan_nodes.where("is_leaf"),
            catalog_tables,
            "ended_at",
        )
        .groupBy("table_id")
        .agg(*exprs("max(ended_at) AS last_read_at"))
    )
    return (
        catalog_tables.join(last_reads, "table_id", "left")
        .where(f"(greatest(last_read_at, create_time) > {cutoff}) IS NOT TRUE")
        .selectExpr(
            "table_id",
            "catalog_key",
            "db",
            "tbl",
            "owner",
            "IF(last_read_at IS NULL, 'never_read', 'idle') AS state",
            "last_read_at",
        )
    )


def find_catalog_bypass_reads(
    runs: DataFrame, plan_nodes: DataFrame, catalog_tables: DataFrame
) -> DataFrame:
    """Count, per execution and table, the table's files that were read directly by path."""
    folders = catalog_tables.where("storage.location != ''").selectExpr(
        f"{paths.strip_trailing_slashes('storage.location')} AS folder",
        "table_id",
        "owner",
    )
    files = materialize(
        _get_input_files(runs, plan_nodes, "exec_user", "ended_at").distinct()
    )
    return (
        join_innermost_folder(files, first_per_key(folders, ["folder"], "table_id"))
        .groupBy("execution_id", "table_id", "exec_user", "owner", "ended_at")
        .count()
        .selectExpr(
            "execution_id",
            "table_id",
            "count AS n_files",
            "exec_user",
            "owner",
            "ended_at AS read_at",
        )
    )


def find_file_dependencies(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Count the files read and the writing processes for each output folder and reading process."""
    folders = (
        mentions.get_output_datasets(runs, "process_qn")
        .where(paths.IS_LOCATION)
        .groupBy(*exprs(f"{paths.strip_trailing_slashes('qualified_name')} AS folder"))
        .agg(*exprs("count(DISTINCT process_qn) AS n_writers"))
    )
    files = materialize(
        _get_input_files(runs, plan_nodes, "process_qn").drop("execution_id").distinct()
    )
    return (
        join_innermost_folder(files, folders)
        .groupBy("folder", "process_qn", "n_writers")
        .count()
        .selectExpr(
            "folder", "process_qn AS reader_qn", "count AS n_files", "n_writers"
        )
    )


def _get_input_files(
    runs: DataFrame, plan_nodes: DataFrame, *extra_columns: str
) -> DataFrame:
    return (
        mentions.get_input_datasets(
            runs, plan_nodes.where("tbl IS NULL"), *extra_columns
        )
        .where(paths.IS_FILE)
        .drop("type_name")
    )


def count_cross_system_flows(edges: DataFrame) -> DataFrame:
    """Count edges, processes and datasets over a cube of week, input type and output type.

    Collects the finest-grained cells of each process and dataset, then counts it once in every subtotal
    they roll up to. Each subtotal therefore needs only counters, not a set of distinct members. Edges are
    counted with the cell itself as the member.
    """
    dimensions = ["week", "input_type", "output_type"]
    member_key = ["measure", "member_type", "member"]

    def grouping_key_expr(grouping_set: Collection[str]) -> str:
        return " || char(0) || ".join(
            f"nvl(cell.{column}, '')" if column in grouping_set else "'ALL'"
            for column in dimensions
        )

    grouping_keys = ", ".join(
        grouping_key_expr(grouping_set)
        for size in range(len(dimensions) + 1)
        for grouping_set in combinations(dimensions, size)
    )
    members_expr = f"""stack(4, 'edge', '', {grouping_key_expr(dimensions)},
                           'process', '', process_qn,
                           'input', input_type, input_qn,
                           'output', output_type, output_qn) AS (measure, member_type, member)"""
    dimension_exprs = [
        f"nvl(nullif(split_part(total, char(0), {n}), ''), 'ALL') AS {name}"
        for n, name in enumerate(dimensions, 1)
    ]
    return (
        edges.selectExpr(
            "*",
            f"struct(string({times.utc_week('ended_at')}) AS week, input_type, output_type) AS cell",
        )
        .selectExpr("cell.*", members_expr)
        .groupBy(*dimensions, *member_key)
        .agg(*exprs("count(*) AS edges"))
        .groupBy(*member_key)
        .agg(
            *exprs(
                f"collect_list(struct({', '.join(dimensions)})) AS cells",
                "sum(edges) AS edges",
            )
        )
        .selectExpr(
            "*",
            f"explode(array_distinct(flatten(transform(cells, cell -> array({grouping_keys}))))) AS total",
        )
        .groupBy("total", "measure")
        .agg(*exprs("sum(IF(measure = 'edge', edges, 1)) AS n"))
        .groupBy(*exprs(*dimension_exprs))
        .agg(
            *exprs(
                "sum(IF(measure = 'edge', n, 0)) AS n_edges",
                "sum(IF(measure = 'process', n, 0)) AS n_processes",
                "sum(IF(measure = 'input', n, 0)) AS n_inputs",
                "sum(IF(measure = 'output', n, 0)) AS n_outputs",
            )
        )
    )


def build_daily_audience_sketches(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Build theta sketches (the smallest few thousand hashes) of users and applications per dataset and day."""
    return (
        mentions.get_input_datasets(runs, plan_nodes, "exec_user", "app_id", "ended_at")
        .groupBy(*exprs(*ENTITY_KEY_COLUMNS, f"{_DAY} AS day"))
        .agg(
            *exprs(
                f"theta_sketch_agg(IF(exec_user IS NULL, NULL, xxhash64(exec_user)), {_SKETCH_LG_SIZE}) AS users",
                f"theta_sketch_agg(xxhash64(app_id), {_SKETCH_LG_SIZE}) AS apps",
            )
        )
    )


def estimate_audience(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and applications per dataset from ``build_daily_audience_sketches``.

    Filter the sketches by day first to restrict the estimate to a period.
    """
    return daily_sketches.groupBy(*ENTITY_KEY_COLUMNS).agg(
        *exprs(
            "count(*) AS n_days",
            "theta_sketch_estimate(theta_union_agg(users)) AS approx_users",
            "theta_sketch_estimate(theta_union_agg(apps)) AS approx_apps",
        )
    )


def compute_duration_quantiles(executions: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations of successful batch executions per day and command."""
    return (
        executions.where(
            "status = 'SUCCEEDED' AND NOT is_streaming AND duration_ns IS NOT NULL"
        )
        .selectExpr(
            "execution_id",
            f"{_DAY} AS day",
            "nvl(command, '(read)') AS command",
            "duration_ns",
        )
        .distinct()
        .groupBy("day", "command")
        .agg(
            *exprs(
                "count(*) AS n",
                "max(duration_ns) AS max_ns",
                f"percentile_approx(duration_ns, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q",
            )
        )
        .selectExpr(
            "day",
            "command",
            "n",
            "max_ns",
            "q[0] AS p50_ns",
            "q[1] AS p90_ns",
            "q[2] AS p99_ns",
        )
    )

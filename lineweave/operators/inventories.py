"""Build entities and inventories for datasets outside the catalogs: files, JDBC tables and HBase tables."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, hbase, jdbc, evaluate_once, paths
from lineweave.operators.settings import with_settings


def resolve_paths(path_references: DataFrame, app_settings: DataFrame) -> DataFrame:
    """Resolve each ``path`` to a file entity using its application's settings. Invalid paths yield nulls."""
    return (
        with_settings(path_references, app_settings)
        .selectExpr(
            *path_references.columns,
            f"{evaluate_once(paths.qualified_name('path'))} AS uri",
        )
        .selectExpr(
            *path_references.columns,
            f"{paths.type_name('uri')} AS type_name",
            "uri AS qualified_name",
            f"{paths.name('uri')} AS name",
            f"{paths.cluster_name('uri')} AS cluster_name",
        )
    )


def build_directory_inventory(resolved_paths: DataFrame) -> DataFrame:
    """Roll up resolved paths into each of their ancestor directories.

    Paths are first aggregated by parent directory, so only directories are exploded per ancestor.
    """
    files = resolved_paths.where("startswith(name, '/') AND name != '/'").selectExpr(
        f"{paths.file_system('qualified_name')} AS file_system",
        "left(name, length(name) - length(substring_index(name, '/', -1)) - 1) AS parent",
        "qualified_name",
        "app_id",
        "seen_at",
    )
    counts = files.groupBy("file_system", "parent").agg(
        *exprs(
            "count(*) AS mentions",
            "count(DISTINCT qualified_name) AS files",
            "max(seen_at) AS seen_at",
        )
    )
    directory_apps = files.selectExpr("file_system", "parent", "app_id").distinct()
    return (
        counts.unionByName(directory_apps, allowMissingColumns=True)
        .selectExpr("*", "explode(sequence(0, size(split(parent, '/')) - 1)) AS depth")
        .selectExpr(
            "*",
            "IF(depth = 0, '/', substring_index(parent, '/', depth + 1)) AS directory",
        )
        .groupBy("file_system", "directory", "depth")
        .agg(
            *exprs(
                "sum(mentions) AS n_mentions",
                "sum(files) AS n_entities",
                "count(DISTINCT app_id) AS n_apps",
                "max(seen_at) AS last_seen_at",
            )
        )
    )


def resolve_connections(connections: DataFrame) -> DataFrame:
    """Add the dialect, database and table entity of each JDBC connection."""
    return connections.selectExpr(
        "*",
        f"{jdbc.dialect('url')} AS dialect",
        f"{jdbc.database_name('url')} AS database_name",
        "'rdbms_table' AS type_name",
        f"{jdbc.qualified_name('url', 'dbtable')} AS qualified_name",
        "nvl(dbtable, '') AS name",
    )


def build_rdbms_inventory(resolved_connections: DataFrame) -> DataFrame:
    """Return one row per dialect and external table, with connection, application and URL counts."""
    return resolved_connections.groupBy("dialect", "qualified_name").agg(
        *exprs(
            "max_by(name, conn_id) AS name",
            "count(*) AS n_connections",
            "count(DISTINCT app_id) AS n_apps",
            "count(DISTINCT nvl(url, '')) AS n_urls",
            "min(conn_id) AS first_conn_id",
            "max(conn_id) AS last_conn_id",
        )
    )


def build_hbase_inventory(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Return one row per HBase table read by any run, including untracked runs."""
    table = hbase.table("options['catalog']")
    return (
        plan_nodes.where("is_leaf AND leaf_kind = 'HBaseRelation'")
        .selectExpr("execution_id", f"{evaluate_once(table)} AS parsed")
        .where("parsed.name IS NOT NULL")
        .join(
            runs.selectExpr("execution_id", "cluster_name", "ended_at").distinct(),
            "execution_id",
        )
        .groupBy(
            *exprs(
                f"{hbase.qualified_name('parsed')} AS qualified_name",
                "'hbase_table' AS type_name",
            )
        )
        .agg(
            *exprs(
                f"min({hbase.name('parsed')}) AS name",
                f"min({hbase.uri('parsed')}) AS uri",
                "count(DISTINCT execution_id) AS n_executions",
                "max(ended_at) AS last_read_at",
            )
        )
    )

"""Build entities from crawled database and table definitions, and look up those definitions."""

from pyspark.sql import DataFrame

from lineweave.functions import entities, exprs, sql_string_list, tables, text
from lineweave.operators import mentions
from lineweave.operators.settings import NAMING_COLUMNS, resolve_application_catalogs
from lineweave.plans.joins import (
    first_per_key,
    join_without_broadcast,
    join_skewed_to_aggregate,
)

DATABASE_KEY = ["catalog_key", "db_name"]
TABLE_KEY = [*DATABASE_KEY, "table_name"]

TABLE_TYPE = "nvl(table_type, 'MANAGED')"
PROVIDER = "nvl(provider, '')"
PARTITION_PROVIDER = "IF(tracks_partitions, 'Catalog', NULL)"
SCHEMA_DESCRIPTION = "'struct<' || concat_ws(',', transform(columns, c -> nvl(c.name, '') || ':' || nvl(c.type, ''))) || '>'"

_CREATE_TABLE_COMMANDS = ("CreateTableCommand", "CreateDataSourceTableCommand")
_CTAS_COMMANDS = (
    "CreateHiveTableAsSelectCommand",
    "CreateDataSourceTableAsSelectCommand",
)


def get_crawled_tables(catalog_tables: DataFrame, *columns: str) -> DataFrame:
    """Select ``table_id`` and the given expressions from the crawled tables, deduplicated by ``TABLE_KEY``."""
    keyed = catalog_tables.selectExpr(
        "catalog_key", "db AS db_name", "tbl AS table_name", "table_id", *columns
    )
    return first_per_key(keyed, TABLE_KEY, "table_id")


def get_crawled_databases(catalog_databases: DataFrame, *columns: str) -> DataFrame:
    """Select ``db_id`` and the given expressions from the crawled databases, deduplicated by ``DATABASE_KEY``."""
    keyed = catalog_databases.selectExpr(
        "catalog_key", "name AS db_name", "db_id", *columns
    )
    return first_per_key(keyed, DATABASE_KEY, "db_id")


def build_database_entities(databases: DataFrame) -> DataFrame:
    """Build an entity for each crawled database. Definitions have no owner, so the caller must add ``owner``."""
    attributes = {
        "name": "name",
        "description": "nvl(description, '')",
        "location": "location",
        "owner": "owner",
        "ownerType": "'USER'",
    }
    return databases.selectExpr(
        "'spark_db' AS type_name",
        f"{tables.database_qn('name')} AS qualified_name",
        *entities.build_body_exprs(
            attributes, maps={"parameters": "nvl(properties, map())"}
        ),
        "db_id AS crawl_id",
    )


def table_entities(catalog_tables: DataFrame) -> DataFrame:
    """Build an entity for each crawled table, with relations to its database and storage descriptor."""
    attributes = {
        "name": "tbl",
        "tableType": TABLE_TYPE,
        "schemaDesc": SCHEMA_DESCRIPTION,
        "provider": PROVIDER,
        "partitionProvider": PARTITION_PROVIDER,
        "owner": "owner",
        "ownerType": "'USER'",
        "createTime": "unix_millis(create_time)",
        "comment": "comment",
    }
    lists = {
        "partitionColumnNames": "nvl(array_compact(partition_columns), array())",
        "unsupportedFeatures": "nvl(array_compact(unsupported_features), array())",
    }
    maps = {"bucketSpec": "bucket_spec", "parameters": "nvl(properties, map())"}
    table_qn = tables.table_qn("db", "tbl")
    return catalog_tables.selectExpr(
        "'spark_table' AS type_name",
        f"{table_qn} AS qualified_name",
        *entities.build_body_exprs(
            attributes, lists, maps, table_relations(tables.database_qn("db"), table_qn)
        ),
        "table_id AS crawl_id",
    )


def table_relations(database_qn: str, table_qn: str) -> str:
    """Return a SQL expression for a table's relations to its database and storage descriptor."""
    database = entities.relation_struct("db", "spark_db", database_qn)
    storage = entities.relation_struct(
        "sd", "spark_storagedesc", tables.storage_qn(table_qn)
    )
    return f"array({database}, {storage})"


def storage_entities(catalog_tables: DataFrame) -> DataFrame:
    """Build a storage descriptor entity for each crawled table."""
    attributes = {
        "location": "storage.location",
        "inputFormat": "storage.input_format",
        "outputFormat": "storage.output_format",
        "serde": "storage.serde",
        "compressed": "storage.compressed IS TRUE",
    }
    return catalog_tables.selectExpr(
        "'spark_storagedesc' AS type_name",
        f"{tables.storage_qn(tables.table_qn('db', 'tbl'))} AS qualified_name",
        *entities.build_body_exprs(
            attributes, maps={"parameters": "nvl(storage.properties, map())"}
        ),
        "table_id AS crawl_id",
    )


def explode_relations(stored_entities: DataFrame) -> DataFrame:
    """Return one row per entity and distinct relation, dropping relations with null fields."""
    relations = stored_entities.selectExpr(
        *entities.ENTITY_KEY_COLUMNS,
        "inline(array_distinct(relations)) AS (rel, target_type, target_qn)",
    )
    return relations.where(
        "rel IS NOT NULL AND target_type IS NOT NULL AND target_qn IS NOT NULL"
    )


def resolve_table_references(
    runs: DataFrame,
    plan_nodes: DataFrame,
    catalog_tables: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Resolve the table name on each plan node and look up its ``table_id``. Duplicate nodes are preserved."""
    context = runs.selectExpr(
        "execution_id", "session_db", *NAMING_COLUMNS, *extra_columns
    ).distinct()
    table_nodes = join_without_broadcast(
        plan_nodes.where("tbl IS NOT NULL"), context, "execution_id"
    )
    resolved = table_nodes.selectExpr(
        "execution_id", "node_id", *resolved_table_exprs("db", "tbl"), *extra_columns
    )
    return join_skewed_to_aggregate(
        resolved, get_crawled_tables(catalog_tables), TABLE_KEY, "left"
    )


def get_snapshot_names(catalog_tables: DataFrame, app_settings: DataFrame) -> DataFrame:
    """Return every qualified name of each crawled table, with the number of applications that resolve to it.

    Applications are first aggregated by naming configuration, so each table is joined to a few
    configurations rather than to every application in its catalog.
    """
    naming_configs = (
        resolve_application_catalogs(app_settings)
        .groupBy(
            *exprs(
                "catalog_key",
                "catalog_mode",
                "case_sensitive IS TRUE AS case_sensitive",
                "IF(catalog_mode = 'remote', cluster_name, NULL) AS cluster_name",
            )
        )
        .agg(*exprs("count(*) AS n_apps"))
    )
    return (
        catalog_tables.join(naming_configs, "catalog_key")
        .selectExpr(
            "table_id", *resolved_table_exprs("db", "tbl", in_session=False), "n_apps"
        )
        .groupBy("table_id", *entities.ENTITY_KEY_COLUMNS)
        .agg(*exprs("sum(n_apps) AS n_apps"))
    )


def with_collision_counts(names: DataFrame) -> DataFrame:
    """Add the number of tables sharing each name, and a collision flag, to the output of ``get_snapshot_names``."""
    table_counts = names.groupBy(*entities.ENTITY_KEY_COLUMNS).agg(
        *exprs("count(*) AS n_tables")
    )
    return join_skewed_to_aggregate(
        names, table_counts, entities.ENTITY_KEY_COLUMNS
    ).selectExpr(*names.columns, "n_tables", "n_tables > 1 AS collides")


def get_created_tables(runs: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Return the table from each CREATE TABLE or CTAS, preferring the crawled definition to the statement's."""
    statement_definition = """struct(CAST(NULL AS string) AS table_type, provider,
                       IF(command = 'CreateHiveTableAsSelectCommand', exec_user, NULL) AS owner,
                       out_path AS location)"""
    created = (
        runs.where(
            f"tracked AND command IN ({sql_string_list(_CREATE_TABLE_COMMANDS + _CTAS_COMMANDS)})"
        )
        .where("out_table IS NOT NULL")
        .selectExpr(
            "execution_id",
            "ended_at",
            *resolved_table_exprs("out_db", "out_table"),
            f"command IN ({sql_string_list(_CREATE_TABLE_COMMANDS)}) AS entity_only",
            f"{statement_definition} AS stated",
        )
        .distinct()
    )
    crawled = get_crawled_tables(
        catalog_tables,
        "struct(table_type, provider, owner, storage.location) AS crawled",
    )
    origin = """CASE WHEN type_name = 'hive_table' THEN 'reference'
                     WHEN crawled IS NULL THEN 'statement' ELSE 'catalog' END"""
    fields = {
        "table_type": TABLE_TYPE,
        "provider": PROVIDER,
        "owner": "owner",
        "location": "location",
    }
    return (
        join_skewed_to_aggregate(created, crawled, TABLE_KEY, "left")
        .selectExpr("*", f"{origin} AS origin", "inline(array(nvl(crawled, stated)))")
        .selectExpr(
            "execution_id",
            *entities.ENTITY_KEY_COLUMNS,
            "entity_only",
            "origin",
            *(
                f"IF(type_name = 'hive_table', NULL, {value}) AS {name}"
                for name, value in fields.items()
            ),
            *TABLE_KEY,
            "ended_at",
        )
    )


def get_directory_exports(runs: DataFrame) -> DataFrame:
    """Return each directory that queries export to, with the options of its latest export."""
    exports = runs.where("command = 'InsertIntoDataSourceDirCommand'")
    export_struct = f"""struct(execution_id, ended_at AS exported_at, out_path AS location, provider,
                        {text.format_writer_options("options")} AS storage_properties)"""
    return (
        mentions.get_output_datasets(
            exports, "ended_at", "out_path", "provider", "options"
        )
        .groupBy("qualified_name")
        .agg(
            *exprs(
                f"max_by({export_struct}, struct(ended_at, execution_id)) AS latest",
                "count(DISTINCT execution_id) AS n_exports",
            )
        )
        .selectExpr("qualified_name", "latest.*", "n_exports")
    )


def resolved_table_exprs(db: str, table: str, in_session: bool = True) -> list[str]:
    """Return select expressions that resolve a raw table reference to ``TABLE_KEY``, type and qualified name."""
    db_name = (
        tables.resolve_database(db) if in_session else tables.normalize_identifier(db)
    )
    table_name = tables.normalize_identifier(table)
    return [
        "catalog_key",
        f"{db_name} AS db_name",
        f"{table_name} AS table_name",
        f"{tables.TYPE_NAME} AS type_name",
        f"{tables.qualified_name(db_name, table_name)} AS qualified_name",
    ]

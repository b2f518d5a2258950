"""Jobs that build stable qualified names and entities for catalogs, tables, files and external tables."""

from pyspark.sql import DataFrame, SparkSession

from lineweave.functions import exprs, jdbc, tables
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.functions.text import format_map_entries
from lineweave.jobs.inputs import Inputs
from lineweave.operators import catalog_events, definitions, inventories
from lineweave.operators.settings import resolve_application_catalogs
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import materialize
from lineweave.sources.warehouse import Warehouse


def catalog_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each application's catalog and the prefix that makes its names unique across catalogs."""
    return resolve_application_catalogs(
        Inputs(spark, input_dir)["app_settings"]
    ).selectExpr(
        "app_id",
        "catalog_mode",
        "catalog_key",
        "catalog_key || '.' AS prefix",
        "collecting",
    )


def table_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each table reference in a plan to its entity type, qualified name and crawled definition."""
    inputs = Inputs(spark, input_dir)
    resolved = definitions.resolve_table_references(
        inputs.runs, inputs["plan_nodes"], inputs["catalog_tables"]
    )
    return resolved.selectExpr(
        "execution_id",
        "node_id",
        "db_name",
        "table_name",
        *ENTITY_KEY_COLUMNS,
        "table_id",
    ).distinct()


def snapshot_qualified_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the qualified names that applications use for each crawled table, and publish any collisions."""
    inputs = Inputs(spark, input_dir)
    names = materialize(
        definitions.get_snapshot_names(inputs["catalog_tables"], inputs["app_settings"])
    )
    names_with_counts = definitions.with_collision_counts(names)
    Warehouse(spark, output_dir).publish(
        colliding_names=names_with_counts.where("collides")
    )
    return names_with_counts


def path_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each referenced path to a file entity, using its application's file system and working directory."""
    inputs = Inputs(spark, input_dir)
    resolved = inventories.resolve_paths(inputs["paths"], inputs["app_settings"])
    return resolved.selectExpr("path_id", *ENTITY_KEY_COLUMNS, "name", "cluster_name")


def path_directory_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count files, references and applications under each directory; publish file entities and quarantine invalid paths."""
    inputs = Inputs(spark, input_dir)
    resolved = materialize(
        inventories.resolve_paths(inputs["paths"], inputs["app_settings"])
    )
    Warehouse(spark, output_dir).publish(
        path_entities=resolved.where("qualified_name IS NOT NULL")
        .selectExpr(*ENTITY_KEY_COLUMNS, "name", "cluster_name")
        .distinct(),
        path_quarantine=resolved.where("qualified_name IS NULL").selectExpr(
            "path_id",
            "IF(path != '', 'illegal_path', 'empty_path') AS reason",
            "path AS detail",
        ),
    )
    return inventories.build_directory_inventory(resolved)


def jdbc_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each JDBC connection to the entity for its target table."""
    resolved = inventories.resolve_connections(Inputs(spark, input_dir)["connections"])
    return resolved.selectExpr(
        "conn_id", "dialect", "database_name", *ENTITY_KEY_COLUMNS, "name"
    )


def rdbms_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an inventory of the external RDBMS tables in use, and a count of unsupported connections."""
    resolved = inventories.resolve_connections(Inputs(spark, input_dir)["connections"])
    warehouse = Warehouse(spark, output_dir)
    inventory = warehouse.publish(
        rdbms_inventory=inventories.build_rdbms_inventory(resolved)
    )
    warehouse.publish(
        rdbms_report=inventory.selectExpr(
            "nvl(sum(n_connections), 0) AS n_connections",
            f"nvl(sum(n_connections) FILTER (WHERE dialect = '{jdbc.UNSUPPORTED}'), 0) AS n_unsupported",
        )
    )
    return inventory


def hbase_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the HBase tables read by queries, with read counts and last read times."""
    inputs = Inputs(spark, input_dir)
    return inventories.build_hbase_inventory(inputs.runs, inputs["plan_nodes"])


def db_entities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an entity per crawled database, owned by the last user to save it; return them formatted for display."""
    inputs = Inputs(spark, input_dir)
    owners = catalog_events.get_database_owners(inputs.events).withColumnRenamed(
        "db_name", "name"
    )
    databases = materialize(
        inputs["catalog_databases"].join(owners, ["catalog_key", "name"], "left")
    )
    Warehouse(spark, output_dir).publish(
        db_entities=definitions.build_database_entities(databases)
    )
    return databases.selectExpr(
        "db_id",
        "'spark_db' AS type_name",
        f"{tables.database_qn('name')} AS qualified_name",
        "name",
        "nvl(description, '') AS description",
        "location",
        f"{format_map_entries('properties')} AS parameters",
        "owner",
        "'USER' AS owner_type",
    )


def table_entities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an entity per crawled table, plus database and storage relations; return the tables formatted for display."""
    inputs = Inputs(spark, input_dir)
    catalog_tables = inputs["catalog_tables"]
    databases = (
        inputs["catalog_databases"].groupBy(*exprs("catalog_key", "name AS db")).count()
    )
    entities = definitions.table_entities(catalog_tables)
    Warehouse(spark, output_dir).publish(
        table_entities=entities, table_relations=definitions.explode_relations(entities)
    )
    qualified_name = tables.table_qn("db", "tbl")
    return join_skewed_to_aggregate(
        catalog_tables, databases, ["catalog_key", "db"], "left"
    ).selectExpr(
        "table_id",
        f"{qualified_name} AS qualified_name",
        "tbl AS name",
        f"{definitions.TABLE_TYPE} AS table_type",
        f"{definitions.PROVIDER} AS provider",
        f"{definitions.SCHEMA_DESCRIPTION} AS schema_desc",
        f"{definitions.PARTITION_PROVIDER} AS partition_provider",
        "concat_ws(',', partition_columns) AS partition_columns",
        f"IF(bucket_spec IS NULL, NULL, {format_map_entries('bucket_spec')}) AS bucket_spec",
        "owner",
        "'USER' AS owner_type",
        "create_time",
        f"{format_map_entries('properties')} AS parameters",
        "comment",
        "concat_ws(',', unsupported_features) AS unsupported_features",
        f"{tables.database_qn('db')} AS db_qn",
        "count IS NOT NULL AS db_known",
        f"{tables.storage_qn(qualified_name)} AS sd_qn",
    )


def storage_entities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a storage descriptor entity per crawled table; return them formatted for display."""
    catalog_tables = Inputs(spark, input_dir)["catalog_tables"]
    published = Warehouse(spark, output_dir).publish(
        storage_entities=definitions.storage_entities(catalog_tables)
    )
    return published.selectExpr(
        "crawl_id AS table_id",
        *ENTITY_KEY_COLUMNS,
        "attributes.location",
        "attributes.inputFormat AS input_format",
        "attributes.outputFormat AS output_format",
        "attributes.serde",
        "boolean(attributes.compressed) AS compressed",
        f"{format_map_entries('maps.parameters')} AS parameters",
    )

"""SQL expressions for naming catalog objects. They require the columns added by ``operators.settings``."""

from lineweave.functions import sql_string_list

TABLE_TYPES = ("hive_table", "spark_table")
IS_TABLE = f"type_name IN ({sql_string_list(TABLE_TYPES)})"

# Tables in a remote metastore are only referenced, using Hive's own qualified name.
TYPE_NAME = "IF(catalog_mode = 'remote', 'hive_table', 'spark_table')"
CLUSTER_SUFFIX = "IF(cluster_name != '', '@' || cluster_name, '')"


def normalize_identifier(identifier: str) -> str:
    """Lowercase an identifier unless the application's catalog is case-sensitive."""
    return f"IF(case_sensitive, {identifier}, lower({identifier}))"


def resolve_database(explicit_db: str) -> str:
    """Resolve a query's database, falling back to the session database and then to 'default'."""
    return normalize_identifier(f"coalesce({explicit_db}, session_db, 'default')")


def qualified_name(db: str, table: str) -> str:
    """Build the qualified table name used in lineage from case-normalized identifiers."""
    hive_qn = f"lower({db} || '.' || {table}) || {CLUSTER_SUFFIX}"
    return f"IF(catalog_mode = 'remote', {hive_qn}, {table_qn(db, table)})"


def database_qn(db: str) -> str:
    return f"catalog_key || '.' || {db}"


def table_qn(db: str, table: str) -> str:
    return f"{database_qn(db)} || '.' || {table}"


def storage_qn(qualified_table_name: str) -> str:
    """Build the qualified name of a table's storage descriptor."""
    return f"{qualified_table_name} || '.storageFormat'"

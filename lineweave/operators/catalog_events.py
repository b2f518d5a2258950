"""Convert catalog (DDL) events into change records that keep an entity store up to date."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, sql_string_list, evaluate_once, paths, tables
from lineweave.operators.definitions import (
    DATABASE_KEY,
    TABLE_KEY,
    get_crawled_databases,
    get_crawled_tables,
)
from lineweave.operators.settings import with_settings
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.timeline import Timeline, previous_non_null

EVENT_ORDER_COLUMNS = ["ts", "event_id"]
IS_DROP_STEP = "verdict IN ('remember_db', 'drop_db')"

# Supported Spark catalog event types, mapped to their verdicts.
VERDICTS = {
    "CreateDatabaseEvent": "save_db",
    "AlterDatabaseEvent": "save_db",
    "DropDatabasePreEvent": "remember_db",
    "DropDatabaseEvent": "drop_db",
    "CreateTableEvent": "save_table",
    "AlterTableEvent": "save_table",
    "RenameTableEvent": "rename",
    "DropTableEvent": "drop_table",
}

_VERDICT = f"""
    CASE WHEN NOT collecting THEN 'disabled'
         WHEN event NOT IN ({sql_string_list(VERDICTS)})
             THEN IF(endswith(event, 'TablePreEvent') OR endswith(event, 'DatabasePreEvent'), 'no_op', 'unknown')
         WHEN event = 'AlterTableEvent' AND NOT alter_kind <=> 'table' THEN 'ignored_alter'
         WHEN db_name IS NULL
              OR endswith(event, 'TableEvent') AND table_name IS NULL
              OR event = 'RenameTableEvent' AND nvl(new_table_name, table_name) = table_name THEN 'invalid'
         {" ".join(f"WHEN event = '{event}' THEN '{verdict}'" for event, verdict in VERDICTS.items())} END"""


def classify_events(catalog_events: DataFrame, app_settings: DataFrame) -> DataFrame:
    """Add a verdict, catalog key and normalised database and table names to each event.

    Classification is stateless, so it also works on streaming DataFrames. Events are not deduplicated.
    """
    return (
        with_settings(catalog_events, app_settings)
        .selectExpr(
            "*",
            f"{tables.normalize_identifier('db')} AS db_name",
            f"{tables.normalize_identifier('name')} AS table_name",
            f"{tables.normalize_identifier('new_name')} AS new_table_name",
        )
        .selectExpr(
            *EVENT_ORDER_COLUMNS,
            "event",
            f"{_VERDICT} AS verdict",
            *TABLE_KEY,
            "new_table_name",
            "app_id",
            "app_user",
            "default_fs",
            "working_dir",
        )
    )


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the events classified as unknown or invalid, with a rejection reason."""
    rejected = events.where("verdict IN ('unknown', 'invalid')")
    return rejected.selectExpr(
        "event_id", "verdict || '_event' AS reason", "event AS detail"
    ).distinct()


def get_database_owners(events: DataFrame) -> DataFrame:
    """Return each database's owner: the user of the application that last created or altered it."""
    save_events = events.where("verdict = 'save_db'")
    return save_events.groupBy(*DATABASE_KEY).agg(
        *exprs("max_by(app_user, struct(ts, event_id)) AS owner")
    )


def get_database_drops(events: DataFrame, catalog_databases: DataFrame) -> DataFrame:
    """Return each database drop event with the path of the dropped database.

    A database's location can't be looked up after it is dropped, so the path is known only if the same
    application first emitted a ``DropDatabasePreEvent``. Each pre-event matches at most one drop.
    """
    drop_events = events.where(IS_DROP_STEP).distinct()
    drops = (
        Timeline.of(drop_events, ["app_id", "db_name"], EVENT_ORDER_COLUMNS)
        .scan(step_before=previous_non_null("verdict"))
        .rows.where("verdict = 'drop_db'")
        .selectExpr("*", "step_before <=> 'remember_db' AS prepared")
    )
    path_expr = f"IF(prepared, {paths.qualified_name('location')}, NULL)"
    return (
        join_skewed_to_aggregate(
            drops,
            get_crawled_databases(catalog_databases, "location"),
            DATABASE_KEY,
            "left",
        )
        .selectExpr("*", f"{evaluate_once(path_expr)} AS path_qn")
        .selectExpr(
            *EVENT_ORDER_COLUMNS,
            *DATABASE_KEY,
            f"{tables.database_qn('db_name')} AS db_qn",
            "prepared",
            f"{paths.type_name('path_qn')} AS path_type",
            "path_qn",
        )
    )


def _change_struct(
    op: str,
    type_name: str,
    qn: str,
    new_qn: str = "NULL",
    name: str = "NULL",
    owner: str = "NULL",
) -> str:
    return f"""struct({type_name} AS type_name, '{op}' AS op, {qn} AS qualified_name,
                      string({new_qn}) AS new_qualified_name, string({name}) AS name, string({owner}) AS owner)"""


_DATABASE_QN = tables.database_qn("db_name")
_TABLE = tables.table_qn("db_name", "table_name")
_NEW_TABLE = tables.table_qn("db_name", "new_table_name")
_STORAGE = tables.storage_qn(_TABLE)
_NEW_STORAGE = tables.storage_qn(_NEW_TABLE)

# Dropping a table emits no change: its entity is retained to preserve the lineage that passes through it.
_CHANGES_BY_VERDICT = {
    "save_db": [
        _change_struct(
            "save", "'spark_db'", _DATABASE_QN, name="db_name", owner="app_user"
        )
    ],
    "save_table": [
        _change_struct(
            "save", "'spark_db'", _DATABASE_QN, name="db_name", owner="table_owner"
        ),
        _change_struct("save", "'spark_storagedesc'", _STORAGE),
        _change_struct(
            "save", "'spark_table'", _TABLE, name="table_name", owner="table_owner"
        ),
    ],
    "rename": [
        _change_struct("update", "'spark_storagedesc'", _STORAGE, _NEW_STORAGE),
        _change_struct(
            "update", "'spark_table'", _TABLE, _NEW_TABLE, name="new_table_name"
        ),
    ],
    "drop_db": [_change_struct("delete", "'spark_db'", _DATABASE_QN)],
}


def derive_entity_changes(
    events: DataFrame, catalog_tables: DataFrame | None = None
) -> DataFrame:
    """Derive database, table and storage descriptor changes from classified events.

    Owners of saved tables are looked up in ``catalog_tables``, and are null if it is omitted.
    """
    change_events = events.where(f"verdict IN ({sql_string_list(_CHANGES_BY_VERDICT)})")
    change_events = change_events.selectExpr(
        *EVENT_ORDER_COLUMNS, "verdict", *TABLE_KEY, "new_table_name", "app_user"
    ).distinct()
    if catalog_tables is None:
        change_events = change_events.selectExpr("*", "NULL AS table_owner")
    else:
        change_events = join_skewed_to_aggregate(
            change_events,
            get_crawled_tables(catalog_tables, "owner AS table_owner"),
            TABLE_KEY,
            "left",
        )
    when_clauses = " ".join(
        f"WHEN '{verdict}' THEN array({', '.join(change_structs)})"
        for verdict, change_structs in _CHANGES_BY_VERDICT.items()
    )
    return change_events.selectExpr(
        *EVENT_ORDER_COLUMNS, *DATABASE_KEY, f"inline(CASE verdict {when_clauses} END)"
    )


def derive_all_changes(
    events: DataFrame, catalog_databases: DataFrame, catalog_tables: DataFrame
) -> DataFrame:
    """Return the changes from ``derive_entity_changes`` plus deletes for the paths of dropped databases."""
    delete_struct = _change_struct("delete", "path_type", "path_qn")
    path_deletes = get_database_drops(events, catalog_databases).where(
        "path_qn IS NOT NULL"
    )
    path_deletes = path_deletes.selectExpr(
        *EVENT_ORDER_COLUMNS, *DATABASE_KEY, f"inline(array({delete_struct}))"
    )
    return derive_entity_changes(events, catalog_tables).unionByName(path_deletes)

"""Replay catalog changes into entity state, and reconcile that state with drop events and crawls."""

from pyspark.sql import DataFrame

from lineweave.functions import entities, exprs, tables
from lineweave.operators import definitions
from lineweave.operators.catalog_events import EVENT_ORDER_COLUMNS
from lineweave.operators.definitions import DATABASE_KEY, TABLE_KEY
from lineweave.operators.renames import resolve_rename_outcomes
from lineweave.plans.joins import first_per_key, join_without_broadcast
from lineweave.plans.staging import materialize
from lineweave.plans.timeline import Timeline, next_non_null


class CatalogReplay:
    """The result of applying entity changes to a store in ``(ts, event_id)`` order.

    The store starts empty, or from the state produced by the ``previous_steps`` of an earlier replay.
    """

    def __init__(self, changes: DataFrame, previous_steps: DataFrame | None = None):
        self.changes = materialize(changes)
        self._saves = self.changes.where("op = 'save'").selectExpr(
            *entities.ENTITY_KEY_COLUMNS,
            *EVENT_ORDER_COLUMNS,
            "name",
            "struct(owner, event_id AS saved_event_id, qualified_name AS saved_as, catalog_key, db_name) AS saved",
        )
        self._movable = self._saves
        if previous_steps is not None:
            self._movable = self._saves.unionByName(
                materialize(_get_final_states(previous_steps))
            )
        renames = self.changes.where("op = 'update'")
        self._renames = renames.join(
            resolve_rename_outcomes(renames, self._movable), "event_id"
        )

    def steps(self) -> DataFrame:
        """Return the state of each affected name after each change: the ``saved`` entity, or null if deleted.

        Once its source entity is resolved, a rename becomes a delete of the old name and a save of the new one.
        """
        rename_sources = self._movable.selectExpr(
            "event_id AS moved", "type_name", "saved"
        )
        expand_rename_expr = "stack(2, qualified_name, NULL, new_qualified_name, saved) AS (qualified_name, saved)"
        resolved_renames = join_without_broadcast(
            self._renames, rename_sources, ["moved", "type_name"]
        )
        rename_steps = resolved_renames.selectExpr(
            "type_name", *EVENT_ORDER_COLUMNS, "name", expand_rename_expr
        )
        deletes = self.changes.where("op = 'delete'").selectExpr(
            *entities.ENTITY_KEY_COLUMNS, *EVENT_ORDER_COLUMNS
        )
        return self._saves.unionByName(rename_steps).unionByName(
            deletes, allowMissingColumns=True
        )

    def entities(self) -> DataFrame:
        return get_current_entities(self.steps())

    def tables(self) -> DataFrame:
        """Return the table entities, with their current name as ``table_name``."""
        return (
            self.entities()
            .where("type_name = 'spark_table'")
            .withColumnRenamed("name", "table_name")
        )

    def collisions(self) -> DataFrame:
        """Return the table renames whose source is missing or whose target already exists."""
        return self._renames.where(
            "type_name = 'spark_table' AND (moved IS NULL OR replaced IS NOT NULL)"
        ).selectExpr(
            "event_id",
            "ts",
            "qualified_name AS old_qn",
            "new_qualified_name AS new_qn",
            "IF(moved IS NULL, 'missing_source', 'overwrites') AS problem",
            "IF(moved IS NULL, NULL, replaced) AS replaced_event_id",
        )


def get_current_entities(steps: DataFrame) -> DataFrame:
    """Return the entities that exist after ``CatalogReplay.steps``; ``saved_as`` is the qualified name at save time."""
    return _get_final_states(steps).selectExpr(
        *entities.ENTITY_KEY_COLUMNS,
        "name",
        "saved.*",
        "event_id AS changed_event_id",
        "ts AS changed_at",
    )


def _get_final_states(steps: DataFrame) -> DataFrame:
    latest_steps = steps.groupBy(*entities.ENTITY_KEY_COLUMNS).agg(
        *exprs("max(struct(ts, event_id, name, saved)) AS last")
    )
    return latest_steps.selectExpr(*entities.ENTITY_KEY_COLUMNS, "last.*").where(
        "saved IS NOT NULL"
    )


def get_crawled_definitions(
    catalog_databases: DataFrame, catalog_tables: DataFrame
) -> DataFrame:
    """Return each entity's crawled definition, excluding name and owner, which come from events."""
    crawled = (
        definitions.build_database_entities(
            catalog_databases.selectExpr("*", "NULL AS owner")
        )
        .unionByName(definitions.table_entities(catalog_tables))
        .unionByName(definitions.storage_entities(catalog_tables))
        .selectExpr(
            "type_name",
            "qualified_name AS saved_as",
            "map_filter(attributes, (k, v) -> k NOT IN ('name', 'owner')) AS attributes",
            "lists",
            "maps",
            "crawl_id",
        )
    )
    return first_per_key(crawled, ["type_name", "saved_as"], "crawl_id").drop(
        "crawl_id"
    )


def enrich_entities(
    entities_df: DataFrame, crawled_definitions: DataFrame
) -> DataFrame:
    """Add attributes and relations, looking up each entity's crawled definition by ``saved_as``."""
    event_attributes_expr = entities.non_null_map({"name": "name", "owner": "owner"})
    relations_expr = definitions.table_relations(
        tables.database_qn("db_name"), "qualified_name"
    )
    return join_without_broadcast(
        entities_df, crawled_definitions, ["type_name", "saved_as"], "left"
    ).selectExpr(
        *entities_df.columns,
        f"map_concat({event_attributes_expr}, nvl(attributes, map())) AS attributes",
        "nvl(lists, map()) AS lists",
        "nvl(maps, map()) AS maps",
        f"IF(type_name = 'spark_table' AND saved_as IS NOT NULL, {relations_expr}, array()) AS relations",
    )


def enrich_changes(changes: DataFrame, crawled_definitions: DataFrame) -> DataFrame:
    """Enrich saves with the attributes and relations of their definition, and updates with the new name."""
    keyed_changes = changes.selectExpr(
        "*", "IF(op = 'save', qualified_name, NULL) AS saved_as"
    )
    return enrich_entities(keyed_changes, crawled_definitions).drop("saved_as")


def find_orphaned_tables(stored_tables: DataFrame, events: DataFrame) -> DataFrame:
    """Find stored tables that were dropped after their last change, either directly or with their database."""
    last_changes = stored_tables.selectExpr(
        *TABLE_KEY, "changed_at AS ts", "changed_event_id AS event_id", "qualified_name"
    )
    drops = events.where("verdict IN ('drop_db', 'drop_table')").selectExpr(
        *DATABASE_KEY,
        "nvl(table_name, '') AS table_name",
        *EVENT_ORDER_COLUMNS,
        "struct(ts, event_id, verdict) AS drop",
    )
    timeline_events = materialize(
        last_changes.unionByName(drops.distinct(), allowMissingColumns=True)
    )
    return (
        Timeline.of(timeline_events, DATABASE_KEY, EVENT_ORDER_COLUMNS)
        .scan(with_database=next_non_null("IF(drop.verdict = 'drop_db', drop, NULL)"))
        .split_by("table_name")
        .scan(alone=next_non_null("IF(drop.verdict = 'drop_table', drop, NULL)"))
        .rows.selectExpr("qualified_name", "least(with_database, alone) AS first")
        .where("qualified_name IS NOT NULL AND first IS NOT NULL")
        .selectExpr(
            "qualified_name",
            "first.event_id AS drop_event_id",
            "first.ts AS dropped_at",
            "first.verdict AS cause",
        )
    )


def compare_with_crawl(
    stored_tables: DataFrame, catalog_tables: DataFrame
) -> DataFrame:
    """Return one row per table in either source, with ``in_store`` and ``in_crawl`` flags."""
    return (
        stored_tables.selectExpr(*TABLE_KEY, "true AS stored")
        .union(catalog_tables.selectExpr("catalog_key", "db", "tbl", "false"))
        .groupBy(*TABLE_KEY)
        .agg(*exprs("bool_or(stored) AS in_store", "bool_or(NOT stored) AS in_crawl"))
    )


def summarize_reconciliation(comparison: DataFrame) -> DataFrame:
    """Count the matched, store-only and crawl-only tables from ``compare_with_crawl`` per database."""
    return comparison.groupBy(*DATABASE_KEY).agg(
        *exprs(
            "count_if(in_store AND in_crawl) AS n_both",
            "count_if(NOT in_crawl) AS n_store_only",
            "count_if(NOT in_store) AS n_crawl_only",
        )
    )

"""Resolve table names across renames.

Replaying events sequentially would put an entire catalog in one task. Instead, one ordered scan
links consecutive events for each name, and repeated self-joins compress the links (pointer
jumping), so a chain of n renames takes O(log n) passes.
"""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, tables
from lineweave.operators.catalog_events import EVENT_ORDER_COLUMNS
from lineweave.operators.definitions import DATABASE_KEY, TABLE_KEY
from lineweave.plans.iteration import iterate
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import materialize
from lineweave.plans.timeline import Timeline, next_non_null, previous_non_null

JUMPS_PER_PASS = 3


def resolve_rename_chains(events: DataFrame) -> DataFrame:
    """Resolve each rename event to the table's final name.

    ``hops`` is the number of renames in the chain. ``fate`` is 'dropped', 'replaced' (another table
    overwrote the final name), or 'live'.
    """
    rename_targets = (
        Timeline.of(
            materialize(_get_table_name_events(events)), TABLE_KEY, EVENT_ORDER_COLUMNS
        )
        .scan(next=next_non_null("struct(event_id, effect)"))
        .rows.where("old_name IS NOT NULL")
    )
    chains = rename_targets.selectExpr(
        "event_id",
        *DATABASE_KEY,
        "old_name",
        "table_name AS final_name",
        "1 AS hops",
        "nvl(next.effect, 'live') AS fate",
        "IF(next.effect = 'moved', next.event_id, NULL) AS onward",
    )
    return iterate(chains, _extend_rename_chains, unfinished="onward IS NOT NULL").drop(
        "onward"
    )


def with_last_event(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``last``, the latest event (ts, event_id, effect) for each row's table name, including database drops."""
    last_table_events = (
        _get_table_name_events(events)
        .groupBy(*TABLE_KEY)
        .agg(*exprs("max(struct(ts, event_id, effect)) AS of_name"))
    )
    last_drop_expr = (
        "max(struct(ts, event_id, 'dropped_with_database' AS effect)) AS of_database"
    )
    last_db_drops = (
        events.where("verdict = 'drop_db'")
        .groupBy(*DATABASE_KEY)
        .agg(*exprs(last_drop_expr))
    )
    joined = join_skewed_to_aggregate(
        join_skewed_to_aggregate(df, last_table_events, TABLE_KEY, "left"),
        last_db_drops,
        DATABASE_KEY,
        "left",
    )
    return joined.selectExpr(*df.columns, "greatest(of_name, of_database) AS last")


def _get_table_name_events(events: DataFrame) -> DataFrame:
    """Return one row per event and table name, with the ``effect`` on the table that had that name."""
    effects_expr = """CASE verdict
        WHEN 'rename' THEN array((table_name AS name, 'moved' AS effect, string(NULL) AS old_name),
                                 (new_table_name AS name, 'replaced' AS effect, table_name AS old_name))
        ELSE array((table_name AS name, IF(verdict = 'drop_table', 'dropped', 'replaced') AS effect,
                    string(NULL) AS old_name)) END"""
    return (
        events.where(
            "verdict IN ('rename', 'drop_table', 'save_table') AND event != 'AlterTableEvent'"
        )
        .selectExpr(
            *EVENT_ORDER_COLUMNS,
            *DATABASE_KEY,
            f"inline({effects_expr}) AS (table_name, effect, old_name)",
        )
        .distinct()
    )


def _extend_rename_chains(walks: DataFrame) -> DataFrame:
    suffixes = walks.selectExpr(
        "event_id AS target", "struct(final_name, hops, fate, onward) AS rest"
    )
    for _ in range(JUMPS_PER_PASS):
        walks = _join_pointer_targets(walks, "onward", suffixes).selectExpr(
            "event_id",
            *DATABASE_KEY,
            "old_name",
            "nvl(rest.final_name, final_name) AS final_name",
            "hops + nvl(rest.hops, 0) AS hops",
            "nvl(rest.fate, fate) AS fate",
            "rest.onward AS onward",
        )
    return walks


def apply_final_table_names(references: DataFrame, events: DataFrame) -> DataFrame:
    """Rewrite references to tables renamed after the run's ``ended_at`` to use their final names.

    A statement that creates its output may be reported before the create event, so for writes
    that event is not treated as another table replacing the output.
    """
    final_names = resolve_rename_chains(events).selectExpr(
        "event_id", "final_name AS walk_end"
    )
    name_events = materialize(
        _get_table_name_events(events)
        .join(final_names, "event_id", "left")
        .selectExpr(
            *EVENT_ORDER_COLUMNS,
            *TABLE_KEY,
            "effect",
            "effect = 'replaced' AND old_name IS NULL AS creates",
            "IF(effect = 'moved', walk_end, table_name) AS decides",
        )
    )
    keyed_references = materialize(
        references.selectExpr(
            "*",
            f"{tables.resolve_database('container')} AS db_name",
            f"IF(kind = 'table', {tables.normalize_identifier('item')}, NULL) AS table_name",
        )
    )
    renamed = name_events.where("effect = 'moved'").select(*TABLE_KEY).distinct()
    # Lookup rows have a null event id, so they sort before events with the same timestamp.
    lookups = join_skewed_to_aggregate(
        keyed_references, renamed, TABLE_KEY, "left_semi"
    )
    lookups = lookups.selectExpr(*TABLE_KEY, "ended_at AS ts").distinct()
    resolved_names = (
        Timeline.of(
            name_events.unionByName(lookups, allowMissingColumns=True),
            TABLE_KEY,
            EVENT_ORDER_COLUMNS,
        )
        .scan(
            if_read=next_non_null("decides"),
            if_written=next_non_null("IF(creates, NULL, decides)"),
        )
        .rows.where("event_id IS NULL")
        .selectExpr(*TABLE_KEY, "ts AS ended_at", "if_read", "if_written")
    )
    passthrough_columns = [column for column in references.columns if column != "item"]
    return keyed_references.join(
        resolved_names, [*TABLE_KEY, "ended_at"], "left"
    ).selectExpr(
        *passthrough_columns, "nvl(IF(is_input, if_read, if_written), item) AS item"
    )


def resolve_rename_outcomes(renames: DataFrame, saves: DataFrame) -> DataFrame:
    """Return the entities each rename affects when table renames and saves are applied in order.

    ``moved`` and ``replaced`` identify the entities under the old and new names by their latest save
    event, or are null if there is no such entity. Renaming a missing entity is a no-op, so the new
    name holds the moved entity if there was one and otherwise keeps its previous entity.
    """
    table_filter = "type_name = 'spark_table'"
    unpivot_expr = (
        "stack(2, qualified_name, 'old', new_qualified_name, 'new') AS (name, side)"
    )
    name_events = renames.where(table_filter).selectExpr(
        *EVENT_ORDER_COLUMNS, unpivot_expr
    )
    name_events = name_events.union(
        saves.where(table_filter).selectExpr(
            *EVENT_ORDER_COLUMNS, "qualified_name", "'save'"
        )
    )
    lookups = (
        Timeline.of(name_events, ["name"], EVENT_ORDER_COLUMNS)
        .scan(before=previous_non_null("struct(event_id, side)"))
        .rows.where("side != 'save'")
        .selectExpr(
            "event_id",
            "side = 'old' AS is_old",
            "IF(before.side = 'new', before.event_id, NULL) AS ask",
            "IF(before.side = 'save', before.event_id, NULL) AS saved",
        )
    )
    resolved = iterate(lookups, _contract_lookups, unfinished="ask IS NOT NULL")
    return _pivot_lookups(resolved).selectExpr(
        "event_id", "old_saved AS moved", "new_saved AS replaced"
    )


def _pivot_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.groupBy("event_id").agg(
        *exprs(
            "max(IF(is_old, ask, NULL)) AS old_ask",
            "max(IF(is_old, saved, NULL)) AS old_saved",
            "max(IF(is_old, NULL, ask)) AS new_ask",
            "max(IF(is_old, NULL, saved)) AS new_saved",
        )
    )


def _contract_lookups(lookups: DataFrame) -> DataFrame:
    """Run one pass of tree contraction (Miller and Reif, 1985).

    A lookup resolves to the entity under the new name after rename ``ask``, falling back to ``saved``.
    Unless both sides of a rename are still unresolved, its outcome can be expressed in the same form
    and substituted into every lookup that points to it.
    """
    substitutions = (
        _pivot_lookups(lookups)
        .where("old_saved IS NOT NULL OR old_ask IS NULL OR new_ask IS NULL")
        .selectExpr(
            "event_id AS target",
            "IF(old_saved IS NULL, nvl(old_ask, new_ask), old_ask) AS ask_instead",
            "nvl(old_saved, new_saved) AS saved_instead",
        )
    )
    for _ in range(JUMPS_PER_PASS):
        lookups = _join_pointer_targets(lookups, "ask", substitutions).selectExpr(
            "event_id",
            "is_old",
            "IF(target IS NULL, ask, ask_instead) AS ask",
            "nvl(saved_instead, saved) AS saved",
        )
    return lookups


def _join_pointer_targets(
    df: DataFrame, pointer_column: str, targets: DataFrame
) -> DataFrame:
    """Left join each row to its target. Null pointers use the row's own id as the join key to avoid skew."""
    (join_condition,) = exprs(
        f"nvl({pointer_column}, event_id) = target AND {pointer_column} IS NOT NULL"
    )
    return df.join(targets, join_condition, "left")

"""Entity store history: versions, attribute changes and unmatched calls."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, sql_string_list
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators.store import with_entity_key
from lineweave.plans.joins import explode_range
from lineweave.plans.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_count,
)

_WRITE_OPS = ("save", "update", "delete")
_VERSIONS_PER_BLOCK = 32


def unmatched_calls(store_calls: DataFrame) -> DataFrame:
    """Return updates and deletes that matched no entity, with the next save as the possible intended target."""
    save_id_expr = "IF(op = 'save', call_id, NULL)"
    return (
        _replay_calls(store_calls, _WRITE_OPS)
        .scan(
            save_before=previous_non_null(save_id_expr),
            next_save_call_id=next_non_null(save_id_expr),
        )
        .rows.where("NOT effective")
        .selectExpr(
            "call_id",
            "op",
            *ENTITY_KEY_COLUMNS,
            "IF(save_before IS NULL, 'never_saved', 'deleted') AS reason",
            "next_save_call_id",
        )
    )


def build_version_history(store_calls: DataFrame) -> DataFrame:
    """Return every version of each entity with its full attributes and validity period (SCD Type 2)."""
    versions = _versions(_assign_versions(store_calls, _WRITE_OPS))
    periods = versions.rows.selectExpr(
        "call_id",
        *ENTITY_KEY_COLUMNS,
        "version",
        "called_at AS valid_from",
        "next_call.called_at AS valid_to",
        "next_call.op AS ended_by",
    )
    return _with_attributes(periods, _get_attribute_spans(versions))


def lookup_as_of(store_calls: DataFrame) -> DataFrame:
    """Resolve each 'get' call to the entity version that was valid at the time of the call."""
    versioned_calls = _assign_versions(store_calls, (*_WRITE_OPS, "get"))
    get_calls = versioned_calls.rows.where("op = 'get'").selectExpr(
        "call_id",
        *ENTITY_KEY_COLUMNS,
        "version",
        "present AS found",
        "IF(present, last_change, NULL) AS version_call_id",
    )
    results = _with_attributes(
        get_calls, _get_attribute_spans(_versions(versioned_calls))
    )
    return results.selectExpr(
        "call_id",
        "found",
        "version_call_id",
        "IF(found, attributes, NULL) AS attributes",
    )


def get_attribute_changes(store_calls: DataFrame) -> DataFrame:
    """Return one row per call and changed attribute, treating missing and null values as equal."""
    spans = _get_attribute_spans(_versions(_assign_versions(store_calls, _WRITE_OPS)))
    boundaries_expr = "stack(2, set_by, NULL, value, ended_by, value, NULL) AS (call, old_value, new_value)"
    return (
        spans.where("value IS NOT NULL")
        .selectExpr(*ENTITY_KEY_COLUMNS, "attribute", boundaries_expr)
        .where("call IS NOT NULL")
        .groupBy(
            *exprs(
                "call.call_id",
                "attribute",
                *ENTITY_KEY_COLUMNS,
                "call.op",
                "call.caller",
                "call.called_at",
            )
        )
        .agg(*exprs("max(old_value) AS old_value", "max(new_value) AS new_value"))
        .where("NOT old_value <=> new_value")
    )


def _replay_calls(
    store_calls: DataFrame, ops: tuple[str, ...], *extra_columns: str
) -> Timeline:
    """Deduplicate and order calls per key, flagging whether the entity is ``present`` before each call."""
    calls = (
        with_entity_key(store_calls)
        .where(f"op IN ({sql_string_list(ops)})")
        .selectExpr(*ENTITY_KEY_COLUMNS, "called_at", "call_id", "op", *extra_columns)
        .dropDuplicates([*ENTITY_KEY_COLUMNS, "called_at", "call_id", "op"])
    )
    return (
        Timeline.of(calls, ENTITY_KEY_COLUMNS, ["called_at", "call_id"])
        .scan(reset_by=previous_non_null("IF(op IN ('save', 'delete'), op, NULL)"))
        .adding("reset_by <=> 'save' AS present")
        .adding("op = 'save' OR present AND op != 'get' AS effective")
    )


def _assign_versions(store_calls: DataFrame, ops: tuple[str, ...]) -> Timeline:
    """Replay the calls, adding the ``version`` after each one and the previous and next effective calls."""
    timeline = _replay_calls(store_calls, ops, "attributes", "caller")
    return timeline.adding("struct(call_id, op, caller, called_at) AS call").scan(
        version=running_count("effective AND op != 'delete'"),
        last_change=previous_non_null("IF(effective, call_id, NULL)"),
        next_call=next_non_null("IF(effective, call, NULL)"),
    )


def _versions(versioned_calls: Timeline) -> Timeline:
    return versioned_calls.where("effective AND op != 'delete'")


def _get_attribute_spans(versions: Timeline) -> DataFrame:
    """Return one row per attribute write, with its valid version range and the call that ends it.

    A value is valid until the attribute is overwritten or the entity is saved again or deleted.
    """
    reset_expr = "IF(next_call.op = 'update', NULL, struct(version, next_call AS call))"
    return (
        versions.scan(later_reset=next_non_null(reset_expr))
        .adding("explode(attributes) AS (attribute, value)")
        .split_by("attribute")
        .scan(overwritten=next_non_null("struct(version - 1 AS version, call)"))
        .rows.selectExpr("*", f"nvl({reset_expr}, later_reset) AS reset")
        .selectExpr(
            "*", "IF(overwritten.version < reset.version, overwritten, reset) AS until"
        )
        .selectExpr(
            *ENTITY_KEY_COLUMNS,
            "attribute",
            "value",
            "version AS first_version",
            "until.version AS last_version",
            "call AS set_by",
            "until.call AS ended_by",
        )
    )


def _with_attributes(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the ``attributes`` that are valid at each distinct row's ``version``.

    The range join is binned into blocks of versions, which keeps its cost linear for long histories.
    """
    block_size = _VERSIONS_PER_BLOCK
    span_values = spans.drop("set_by", "ended_by").withColumnsRenamed(
        dict(zip(ENTITY_KEY_COLUMNS, ["span_type", "span_qn"]))
    )
    binned_spans = explode_range(
        span_values,
        f"first_version DIV {block_size}",
        f"last_version DIV {block_size}",
        "block",
    )
    (join_condition,) = exprs(
        f"""type_name = span_type AND qualified_name = span_qn AND version DIV {block_size} = block
            AND version BETWEEN first_version AND last_version"""
    )
    entries_expr = "collect_list(IF(attribute IS NULL, NULL, struct(attribute, value)))"
    return (
        df.join(binned_spans.hint("merge"), join_condition, "left")
        .groupBy(*df.columns)
        .agg(*exprs(f"map_from_entries(sort_array({entries_expr})) AS attributes"))
    )

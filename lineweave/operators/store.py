"""Reconstruct the entity store from its call log and query its current state.

A save overwrites an entity, an update sets some attributes of an existing entity, and a delete
removes it. The current state depends only on the latest save or delete per key and the latest update
per attribute. These mutations are max aggregates: they combine before the shuffle even for hot keys,
are unaffected by duplicates or arrival order, and can be merged with mutations from later batches.
"""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, text
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators.definitions import explode_relations
from lineweave.plans.joins import (
    first_per_key,
    join_without_broadcast,
    join_skewed_to_aggregate,
)

CALL_ORDER = "struct(called_at, call_id)"


def with_entity_key(store_calls: DataFrame) -> DataFrame:
    """Normalize each call's entity key by replacing a null qualified name with ''."""
    return store_calls.fillna({"qualified_name": ""})


def calls_to_mutations(store_calls: DataFrame) -> DataFrame:
    """Return one mutation per save, delete or updated attribute; an empty update gets a null attribute."""
    return (
        with_entity_key(store_calls)
        .where("op IN ('save', 'update', 'delete')")
        .selectExpr(
            *ENTITY_KEY_COLUMNS,
            "op = 'update' AS is_update",
            "explode_outer(IF(op = 'update', attributes, NULL)) AS (attribute, value)",
            f"{CALL_ORDER} AS position",
            "IF(op = 'save', struct(nvl(attributes, map()) AS attributes, relations), NULL) AS saved",
        )
    )


def compact_mutations(mutations: DataFrame) -> DataFrame:
    """Drop superseded mutations that cannot affect the state, even with late-arriving data."""
    return (
        mutations.groupBy(*ENTITY_KEY_COLUMNS, "is_update", "attribute")
        .agg(*exprs("max_by(struct(value, position, saved), position) AS last"))
        .selectExpr(
            *ENTITY_KEY_COLUMNS,
            "is_update",
            "attribute",
            "last.*",
            f"max(IF(is_update, NULL, last.position)) OVER (PARTITION BY {', '.join(ENTITY_KEY_COLUMNS)}) AS reset_at",
        )
        .where("reset_at IS NULL OR position >= reset_at")
        .drop("reset_at")
    )


def assemble_entities(latest_mutations: DataFrame) -> DataFrame:
    """Build the current entities from the output of ``compact_mutations``."""
    updates_expr = "collect_list(IF(attribute IS NULL, NULL, struct(attribute, value)))"
    unchanged_attributes_expr = (
        "map_filter(saved.attributes, (k, v) -> NOT map_contains_key(updated, k))"
    )
    return (
        latest_mutations.groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            *exprs(
                "first(saved, true) AS saved",
                "max(IF(is_update, NULL, position.call_id)) AS saved_call_id",
                "max(position) AS changed",
                f"map_from_entries({updates_expr}) AS updated",
            )
        )
        .where("saved IS NOT NULL")
        .selectExpr(
            *ENTITY_KEY_COLUMNS,
            f"map_concat({unchanged_attributes_expr}, updated) AS attributes",
            "nvl(saved.relations, array()) AS relations",
            "saved_call_id",
            "changed.call_id AS changed_call_id",
            "changed.called_at AS changed_at",
        )
    )


def get_current_entities(store_calls: DataFrame) -> DataFrame:
    """Return the store's state after applying all calls in ``(called_at, call_id)`` order."""
    return assemble_entities(compact_mutations(calls_to_mutations(store_calls)))


def format_for_display(entities: DataFrame) -> DataFrame:
    """Format each entity's attributes as a single string and drop its relations."""
    attributes_expr = f"IF(attributes IS NULL, NULL, {text.format_map_entries('attributes')}) AS attributes"
    return entities.selectExpr(
        *(
            attributes_expr if c == "attributes" else c
            for c in entities.columns
            if c != "relations"
        )
    )


def lookup_entities(entities: DataFrame, store_calls: DataFrame) -> DataFrame:
    """Resolve each 'get' call to its entity, falling back to an entity whose relations reference it."""
    get_calls = (
        with_entity_key(store_calls)
        .where("op = 'get'")
        .selectExpr("call_id", *ENTITY_KEY_COLUMNS)
        .distinct()
    )
    direct_entities = entities.selectExpr(
        *ENTITY_KEY_COLUMNS, f"{text.format_map_entries('attributes')} AS attributes"
    )
    relation_targets = entities.selectExpr(
        "struct(qualified_name, type_name) AS holder", "inline(relations)"
    )
    entity_lookup = (
        direct_entities.unionByName(relation_targets, allowMissingColumns=True)
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            *exprs(
                "max(attributes) AS attributes",
                "IF(count(attributes) = 0, min(holder), NULL) AS holder",
            )
        )
    )
    match_type_expr = "CASE WHEN attributes IS NOT NULL THEN 'direct' WHEN holder IS NULL THEN 'missing' ELSE 'relation' END"
    return join_skewed_to_aggregate(
        get_calls, entity_lookup, ENTITY_KEY_COLUMNS, "left"
    ).selectExpr(
        "call_id",
        f"{match_type_expr} AS found",
        "attributes",
        "holder.type_name AS holder_type",
        "holder.qualified_name AS holder_qn",
    )


def search(entities: DataFrame, store_calls: DataFrame) -> DataFrame:
    """Return the entities that match each 'find' call's type and all of its attribute values.

    Identical searches are deduplicated. Each joins on its most selective term first, so common
    values are only checked against a few candidates.
    """
    term_columns = ["type_name", "key", "value"]
    find_calls = (
        store_calls.where("op = 'find' AND size(attributes) > 0")
        .selectExpr(
            "call_id", "type_name", "sort_array(map_entries(attributes)) AS terms"
        )
        .distinct()
    )
    postings = entities.selectExpr(*ENTITY_KEY_COLUMNS, "explode(attributes)")
    frequencies = postings.groupBy(*term_columns).agg(*exprs("count(*) AS holders"))
    query_terms = find_calls.drop("call_id").distinct().selectExpr("*", "inline(terms)")
    rarest_terms = first_per_key(
        join_skewed_to_aggregate(query_terms, frequencies, term_columns, "left"),
        ["type_name", "terms"],
        "struct(nvl(holders, 0), key)",
    )
    matches = (
        rarest_terms.join(postings, term_columns)
        .join(entities, ENTITY_KEY_COLUMNS)
        .where("forall(terms, t -> attributes[t.key] = t.value)")
        .selectExpr(*ENTITY_KEY_COLUMNS, "terms", "changed_at")
    )
    results = find_calls.join(matches, ["type_name", "terms"])
    return results.selectExpr("call_id", "qualified_name", "type_name", "changed_at")


def dangling_relations(entities: DataFrame, store_calls: DataFrame) -> DataFrame:
    """Return relations whose target is missing from the store, and whether it was deleted or never saved."""
    target_key = ["target_type", "target_qn"]
    saved_keys = (
        with_entity_key(store_calls)
        .where("op = 'save'")
        .selectExpr(*ENTITY_KEY_COLUMNS, "false AS present")
    )
    targets = (
        saved_keys.union(entities.selectExpr(*ENTITY_KEY_COLUMNS, "true"))
        .toDF(*target_key, "present")
        .groupBy(*target_key)
        .agg(*exprs("bool_or(present) AS present"))
    )
    return (
        join_skewed_to_aggregate(
            explode_relations(entities), targets, target_key, "left"
        )
        .where("present IS NOT TRUE")
        .selectExpr(
            *ENTITY_KEY_COLUMNS,
            "rel",
            *target_key,
            "IF(present IS NULL, 'never_saved', 'deleted') AS reason",
        )
    )


def compact(store_calls: DataFrame) -> DataFrame:
    """Compact the log to the full call records that determine the current state, retaining tombstones."""
    calls = with_entity_key(store_calls).selectExpr(
        *ENTITY_KEY_COLUMNS, "op", "attributes", f"{CALL_ORDER} AS position"
    )
    last_saves = (
        calls.where("op = 'save'")
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(*exprs("max(position) AS last_save"))
    )
    calls_since_save = join_without_broadcast(
        calls, last_saves, ENTITY_KEY_COLUMNS
    ).where("position >= last_save")
    attribute_keys_expr = "CASE WHEN op = 'update' THEN map_keys(attributes) WHEN op IN ('save', 'delete') THEN array('') END"
    retained_calls = (
        calls_since_save.selectExpr(
            *ENTITY_KEY_COLUMNS,
            "op",
            "position",
            f"explode({attribute_keys_expr}) AS attribute",
        )
        .groupBy(*ENTITY_KEY_COLUMNS, "op", "attribute")
        .agg(
            *exprs("IF(op = 'delete', min(position), max(position)).call_id AS call_id")
        )
        .selectExpr(
            "*",
            f"bool_or(op = 'delete') OVER (PARTITION BY {', '.join(ENTITY_KEY_COLUMNS)}) AS deleted",
        )
        .where("op = 'delete' OR NOT deleted")
    )
    return store_calls.join(retained_calls, "call_id", "left_semi").dropDuplicates(
        ["call_id"]
    )


def diff_stores(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the keys of entities that are missing from one store or differ in attributes or relations."""
    compared_columns = [
        *ENTITY_KEY_COLUMNS,
        "sort_array(map_entries(attributes)) AS entries",
        "relations",
    ]
    combined = left.selectExpr(*compared_columns).union(
        right.selectExpr(*compared_columns)
    )
    return (
        combined.groupBy(*combined.columns)
        .count()
        .where("count = 1")
        .select(*ENTITY_KEY_COLUMNS)
        .distinct()
    )

"""Merge entities defined by catalog events and entities observed in executions into a single store."""

from pyspark.sql import DataFrame

from lineweave.functions import entities, exprs
from lineweave.functions.entities import ENTITY_BODY_COLUMNS, ENTITY_KEY_COLUMNS
from lineweave.operators import datasets
from lineweave.operators.catalog_state import enrich_entities
from lineweave.plans.joins import join_skewed_to_aggregate, last_per_key


def get_observed_datasets(
    references: DataFrame,
    runs: DataFrame,
    process_spans: DataFrame,
    catalog_tables: DataFrame,
) -> DataFrame:
    """Build a full entity for each referenced dataset, timestamped with the end of the last process that used it."""
    timestamped_references = join_skewed_to_aggregate(
        references,
        process_spans.selectExpr("process_qn", "ended_at AS changed_at"),
        "process_qn",
    )
    return datasets.dataset_entities(
        datasets.last_mentions(timestamped_references), runs, catalog_tables
    )


def get_observed_created_tables(
    created_tables: DataFrame, crawled_definitions: DataFrame
) -> DataFrame:
    """Build an entity for each table from ``definitions.get_created_tables``, using its crawled definition if available."""
    statement_attributes_expr = entities.non_null_map(
        {"tableType": "table_type", "provider": "provider", "location": "location"}
    )
    latest_tables = last_per_key(
        created_tables, ENTITY_KEY_COLUMNS, "struct(ended_at, execution_id)"
    )
    keyed_tables = latest_tables.selectExpr(
        "*", "table_name AS name", "qualified_name AS saved_as"
    )
    # Skip the lookup for uncrawled tables: a name containing dots can collide with a crawled table's qualified name.
    uncrawled_tables = enrich_entities(
        keyed_tables.where("origin != 'catalog'"), crawled_definitions.where("false")
    )
    enriched_tables = enrich_entities(
        keyed_tables.where("origin = 'catalog'"), crawled_definitions
    ).union(uncrawled_tables)
    return enriched_tables.selectExpr(
        *ENTITY_KEY_COLUMNS,
        f"IF(origin = 'statement', map_concat(attributes, {statement_attributes_expr}), attributes) AS attributes",
        *ENTITY_BODY_COLUMNS[1:],
        "ended_at AS changed_at",
    )


def merge_entity_sources(
    from_catalog: DataFrame,
    sightings: list[DataFrame],
    processes: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Merge catalog entities with the datasets and processes observed in executions.

    An observation is ignored if a catalog change deleted the entity at the same time or later. Each entity
    takes its body from the highest-priority source: the catalog, then ``sightings`` in the order given.
    Processes have only one source, so they are appended after the aggregation to avoid shuffling their
    large text fields.
    """
    source_records = changes.where("op = 'delete'").selectExpr(
        *ENTITY_KEY_COLUMNS, "ts AS deleted_at"
    )
    for rank, source in enumerate([from_catalog, *sightings]):
        ranked = source.selectExpr(
            *ENTITY_KEY_COLUMNS,
            f"{rank} AS rank",
            "changed_at",
            f"struct({', '.join(ENTITY_BODY_COLUMNS)}) AS body",
        )
        source_records = source_records.unionByName(ranked, allowMissingColumns=True)
    return (
        source_records.groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            *exprs(
                "max(IF(rank = 0, changed_at, NULL)) AS cataloged_at",
                "max(IF(rank > 0, changed_at, NULL)) AS sighted_at",
                "max(deleted_at) AS deleted_at",
                "min_by(body, rank) AS body",
            )
        )
        .selectExpr("*", "IF(deleted_at >= sighted_at, NULL, sighted_at) AS valid_at")
        .selectExpr(
            *ENTITY_KEY_COLUMNS,
            "cataloged_at IS NOT NULL AS from_catalog",
            "valid_at IS NOT NULL AS from_executions",
            "greatest(cataloged_at, valid_at) AS last_seen_at",
            "body.*",
        )
        .where("last_seen_at IS NOT NULL")
        .union(
            processes.selectExpr(
                *ENTITY_KEY_COLUMNS, "false", "true", "changed_at", *ENTITY_BODY_COLUMNS
            )
        )
    )

"""Jobs that process the entity store's call log."""

from pyspark.sql import DataFrame, SparkSession

from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators import store, store_history
from lineweave.plans.staging import materialize
from lineweave.sources.feeds import Feeds
from lineweave.sources.warehouse import Warehouse


class CompactionError(RuntimeError):
    """Raised when the compacted log would produce a different store state than the full log."""


def store_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all saves, updates and deletes, and publish the resulting entities and the unmatched calls."""
    calls = _read_store_calls(spark, input_dir)
    published = Warehouse(spark, output_dir).publish(
        store_entities=store.get_current_entities(calls),
        unmatched_calls=store_history.unmatched_calls(calls),
    )
    return store.format_for_display(published)


def entity_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve all key lookups against the current entities, including lookups through their relations."""
    calls = _read_store_calls(spark, input_dir)
    return store.lookup_entities(
        Warehouse(spark, output_dir).publish(
            store_entities=store.get_current_entities(calls)
        ),
        calls,
    )


def entity_lookup_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each lookup to the entity version as of the time of the call."""
    return store.format_for_display(
        store_history.lookup_as_of(_read_store_calls(spark, input_dir))
    )


def entity_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all attribute searches against the current store state."""
    calls = _read_store_calls(spark, input_dir)
    return store.search(
        materialize(store.get_current_entities(calls).drop("relations")), calls
    )


def entity_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of every entity with its validity interval."""
    versions = store_history.build_version_history(_read_store_calls(spark, input_dir))
    return store.format_for_display(
        Warehouse(spark, output_dir).publish(entity_history=versions)
    )


def attribute_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the audit trail of entity attribute changes, with the user and the old and new values."""
    return store_history.get_attribute_changes(_read_store_calls(spark, input_dir))


def unmatched_store_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find updates and deletes that matched no entity, with any later save that may have arrived out of order."""
    return store_history.unmatched_calls(_read_store_calls(spark, input_dir))


def dangling_relations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find relations of current entities whose target was deleted or never saved."""
    calls = _read_store_calls(spark, input_dir)
    return store.dangling_relations(
        materialize(
            store.get_current_entities(calls).select(*ENTITY_KEY_COLUMNS, "relations")
        ),
        calls,
    )


def store_log_compaction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the ``store_calls`` log and publish it after verifying that it produces the same store state."""
    calls = _read_store_calls(spark, input_dir)
    compacted = materialize(store.compact(calls))
    mismatch = store.diff_stores(
        store.get_current_entities(calls), store.get_current_entities(compacted)
    ).first()
    if mismatch:
        raise CompactionError(
            f"compaction would change {mismatch.type_name} {mismatch.qualified_name!r}"
        )
    published = Warehouse(spark, output_dir).publish(store_calls=compacted)
    return store.with_entity_key(published).selectExpr(
        "call_id", "op", *ENTITY_KEY_COLUMNS
    )


def _read_store_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    return Feeds(spark, input_dir)["store_calls"]

"""Incrementally maintain the entity store from a stream of store calls."""

from pyspark.sql import DataFrame

from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators import store
from lineweave.plans.staging import materialize
from lineweave.streaming.base import Flow, StreamJob, filter_affected_rows


class StoreUpserts(StreamJob):
    """Upsert stored entities. State holds only the latest mutations per key, so it doesn't grow with the call count."""

    name = "live_store_entities"
    key = ENTITY_KEY_COLUMNS
    feeds = ("store_calls",)

    def flows(self) -> dict[str, Flow]:
        state = self.side_table(
            "marks", ENTITY_KEY_COLUMNS, self.bucket(*ENTITY_KEY_COLUMNS)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            mutations = materialize(batch_df)
            affected_keys = mutations.select(*ENTITY_KEY_COLUMNS).distinct()
            if state.has_rows:
                mutations = mutations.unionByName(
                    filter_affected_rows(state.read(near=affected_keys), affected_keys)
                )
            state.upsert(store.compact_mutations(mutations), batch_id)
            self.stored.upsert(
                store.assemble_entities(state.batch(batch_id)),
                batch_id,
                retire=affected_keys,
            )

        return {
            "entities": Flow(
                store.calls_to_mutations(self.stream("store_calls")), process_batch
            )
        }

"""Streaming jobs that process catalog events."""

from functools import cached_property

from pyspark.sql import DataFrame

from lineweave.functions import exprs, sql_string_list, times
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.operators import catalog_events
from lineweave.operators.catalog_state import (
    CatalogReplay,
    get_crawled_definitions,
    enrich_changes,
    enrich_entities,
    get_current_entities,
)
from lineweave.operators.definitions import DATABASE_KEY
from lineweave.plans.joins import join_skewed_to_aggregate, last_per_key
from lineweave.plans.staging import run_concurrently, materialize, materialize_as_table
from lineweave.sources.warehouse import Table, Warehouse
from lineweave.streaming.base import (
    Flow,
    StreamJob,
    filter_affected_rows,
    deduplicate_stream,
)


class CatalogChanges(StreamJob):
    """Maintains entity changes, keyed by event so that a redelivered event replaces its own rows.

    The two events that make up a database drop are stored in a journal. Whenever one arrives, the drops
    for that application and database are recomputed from its timestamp onward, so a directory deletion
    can be emitted or retracted late.
    """

    name = "live_catalog_changes"
    key = ["event_id"]
    feeds = ("catalog_events",)

    def flows(self) -> dict[str, Flow]:
        key_columns = ["app_id", "db_name"]
        journal = self.side_table("drop_steps", partition=self.bucket(*key_columns))
        quarantine = self.side_table("quarantine", self.key)
        crawl_dfs = self.static["catalog_databases"], self.static["catalog_tables"]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            incoming_df = materialize_as_table(batch_df, self.spark)
            drop_steps_df = incoming_df.where(catalog_events.IS_DROP_STEP)

            def upsert_changes() -> None:
                journal.append(drop_steps_df, batch_id)
                prior_df, replay_df = _split_at_batch(
                    journal.read(near=drop_steps_df), drop_steps_df, key_columns
                )
                pending_drops_df = last_per_key(
                    prior_df, key_columns, "struct(ts, event_id)"
                ).where("verdict = 'remember_db'")
                events_df = incoming_df.unionByName(
                    materialize(replay_df.unionByName(pending_drops_df))
                )
                self.stored.upsert(
                    enrich_changes(
                        catalog_events.derive_all_changes(events_df, *crawl_dfs),
                        self._bodies,
                    ),
                    batch_id,
                )

            run_concurrently(
                self.spark,
                upsert_changes,
                lambda: quarantine.upsert(
                    catalog_events.get_rejected_events(incoming_df), batch_id
                ),
            )

        classified_df = catalog_events.classify_events(
            self.stream("catalog_events"), self.static["app_settings"]
        )
        return {"changes": Flow(classified_df, write_batch)}

    @cached_property
    def _bodies(self) -> DataFrame:
        return materialize(
            get_crawled_definitions(
                self.static["catalog_databases"], self.static["catalog_tables"]
            )
        )


class CatalogHistory:
    """The catalog event history a job needs to update entities incrementally.

    A late event can change the outcome of later renames in its database, but cannot affect earlier events
    or other databases. Each batch therefore rewinds every affected database to the batch's earliest event
    in it, and replays only the changes from that point on top of the earlier stored steps.
    """

    def __init__(self, job: StreamJob):
        self._crawls = job.static["catalog_databases"], job.static["catalog_tables"]
        self._changes = job.side_table(
            "changes", partition=f"unix_micros(ts) DIV {times.DAY_MICROS}"
        )
        self._steps = job.side_table(
            "steps", ["event_id", *ENTITY_KEY_COLUMNS], job.bucket(*ENTITY_KEY_COLUMNS)
        )

    def add(self, events_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Apply a batch of classified events; return the enriched entities for the affected keys, and those keys."""
        # Without the merge hint, Spark would collect and broadcast the entire crawl again for every batch.
        changes_df = catalog_events.derive_entity_changes(
            events_df, self._crawls[1].hint("merge")
        )
        # Names with dots can produce the same qualified name in two databases, so those are replayed together.
        self._changes.append(
            changes_df.selectExpr("*", "substring_index(db_name, '.', 1) AS scope"),
            batch_id,
        )
        incoming_df = self._changes.batch(batch_id)
        (first_day,) = incoming_df.selectExpr(
            f"nvl(min({self._changes.partition}), {2**63 - 1})"
        ).first()
        _, replay_df = _split_at_batch(
            self._changes.read(since=first_day), incoming_df, ["catalog_key", "scope"]
        )
        replay_df = materialize_as_table(replay_df.distinct())
        explode_names_expr = (
            "explode(array(qualified_name, new_qualified_name)) AS qualified_name"
        )
        step_keys_df = replay_df.selectExpr(
            "event_id", "type_name", explode_names_expr
        ).dropna()
        entity_keys_df = step_keys_df.select(*ENTITY_KEY_COLUMNS).distinct()

        prior_steps_df = None
        if self._steps.has_rows:
            stored_steps_df = filter_affected_rows(
                self._steps.read(near=step_keys_df), entity_keys_df
            )
            prior_steps_df = materialize(
                stored_steps_df.join(
                    replay_df.select("event_id"), "event_id", "left_anti"
                )
            )
        self._steps.upsert(
            CatalogReplay(replay_df, prior_steps_df).steps(),
            batch_id,
            retire=step_keys_df,
        )
        steps_df = self._steps.batch(batch_id)
        entities_df = get_current_entities(
            steps_df if prior_steps_df is None else steps_df.unionByName(prior_steps_df)
        )
        return enrich_entities(entities_df, self._bodies), entity_keys_df

    @cached_property
    def _bodies(self) -> DataFrame:
        return materialize(get_crawled_definitions(*self._crawls))


class CatalogEntities(StreamJob):
    """Maintains the current catalog entities, with their attributes and relations."""

    name = "live_catalog_entities"
    key = ENTITY_KEY_COLUMNS
    feeds = ("catalog_events",)

    def flows(self) -> dict[str, Flow]:
        history = CatalogHistory(self)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            entities_df, entity_keys_df = history.add(
                materialize_as_table(batch_df, self.spark), batch_id
            )
            self.stored.upsert(entities_df, batch_id, retire=entity_keys_df)

        classified_df = catalog_events.classify_events(
            self.stream("catalog_events"), self.static["app_settings"]
        )
        return {"entities": Flow(classified_df, write_batch)}


def _split_at_batch(
    journal_df: DataFrame, batch_df: DataFrame, key_columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """For each key in the batch, split the journal into rows before the batch's earliest ``ts`` and rows at or after it."""
    affected_df = join_skewed_to_aggregate(
        journal_df,
        batch_df.groupBy(*key_columns).agg(*exprs("min(ts) AS since")),
        key_columns,
    )
    return affected_df.where("ts < since").drop("since"), affected_df.where(
        "ts >= since"
    ).drop("since")


class DdlActivity(StreamJob):
    """Maintains counts of saves, renames and drops per database and event-time hour.

    Events are deduplicated using Spark state, and each batch appends its partial counts to the table. Settings
    are joined outside the stateful query, where a join skewed by a high-volume application can be split.
    """

    name = "live_ddl_activity"
    key = [*DATABASE_KEY, "hour_start"]
    feeds = ("catalog_events",)

    COUNTED = {
        "n_saves": ("save_db", "save_table"),
        "n_renames": ("rename",),
        "n_drops": ("drop_db", "drop_table"),
    }

    @classmethod
    def table_in(cls, warehouse: Warehouse) -> Table:
        return warehouse.table(cls.name, combine=cls._add_up)

    @classmethod
    def _add_up(cls, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*cls.key).agg(
            *exprs(*(f"sum({column}) AS {column}" for column in cls.COUNTED))
        )

    def flows(self) -> dict[str, Flow]:
        settings_df = self.static["app_settings"]
        flag_exprs = [
            f"int(verdict IN ({sql_string_list(verdicts)})) AS {column}"
            for column, verdicts in self.COUNTED.items()
        ]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            events_df = catalog_events.classify_events(
                materialize_as_table(batch_df, self.spark), settings_df
            )
            flagged_df = events_df.selectExpr(
                *DATABASE_KEY, f"{times.utc_hour('ts')} AS hour_start", *flag_exprs
            )
            self.stored.append(
                self._add_up(flagged_df.where(" + ".join(self.COUNTED) + " > 0")),
                batch_id,
            )

        relevant_df = self.stream("catalog_events").where(
            f"event IN ({sql_string_list(catalog_events.VERDICTS)})"
        )
        return {
            "counts": self.stateful_flow(
                deduplicate_stream(relevant_df.drop("received_at")), write_batch
            )
        }

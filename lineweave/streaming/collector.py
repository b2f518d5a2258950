"""Incrementally collect catalog entities, processes and lineage from raw event logs into a single store."""

from pyspark.sql import DataFrame

from lineweave.functions import exprs
from lineweave.functions.entities import ENTITY_BODY_COLUMNS, ENTITY_KEY_COLUMNS
from lineweave.operators import catalog_events, eventlog
from lineweave.operators.eventlog import EXECUTION_KEY
from lineweave.operators.logged_lineage import LoggedStatements
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import (
    run_concurrently,
    materialize_as_table,
    materialize_partitioned,
)
from lineweave.plans.timeline import Timeline, max_before
from lineweave.sources.event_logs import assign_line_ids, stream_event_logs
from lineweave.streaming.base import Flow, StreamJob, filter_affected_rows
from lineweave.streaming.catalog import CatalogHistory

_ENTITY = [*ENTITY_KEY_COLUMNS, *ENTITY_BODY_COLUMNS, "changed_at"]

# Break timestamp ties by application ID, then by line ID.
_EVENT_KEY = "app_id || char(0) || lpad(string(line_id), 19, '0')"

# Filters for the lines each step reads. All other lines are dropped after line IDs are assigned.
_CATALOG_FILTER = "kind = 'catalog' OR stated_at IS NOT NULL"
_STATEMENT_FILTER = "kind IN ('app_start', 'sql_start', 'sql_end')"
_QUARANTINE_FILTER = "kind = 'malformed'"

_IS_APP_START = "kind = 'app_start'"
_PART_SUMMARY = (
    "max(stated_at) AS stated_at",
    f"bool_or({_STATEMENT_FILTER}) AS has_statements",
    f"bool_or({_IS_APP_START}) AS has_introduction",
)


class LogCollector(StreamJob):
    """Streams text event logs from ``landing_dir`` itself. The parts of each log must arrive in order.

    Maintains the side tables ``lineage_edges`` and ``quarantine`` alongside the entity table. Each catalog
    event is assigned the maximum timestamp that precedes it in its application's log. A statement is
    reprocessed whenever a line arrives for one of its executions.
    """

    name = "live_log_entities"
    key = ENTITY_KEY_COLUMNS

    def __init__(self, *args: object, stock_logs: bool = False, **options: object):
        super().__init__(*args, **options)
        self.stock_logs = stock_logs
        self.edges = self.side_table("lineage_edges", ["process_qn"])
        self.quarantine = self.side_table("quarantine")
        self._clocks = self.side_table("clocks", partition=self.bucket("app_id"))
        self._lines = self.side_table(
            "statement_lines", partition=self.bucket("app_id")
        )
        self._catalog = CatalogHistory(self)

    def flows(self) -> dict[str, Flow]:
        return {
            "logs": Flow(
                stream_event_logs(
                    self.spark, self.landing_dir, self.max_files_per_batch
                ),
                self._store,
            )
        }

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = eventlog.index_lines(assign_line_ids(batch_df, self.spark))
        relevant_df = lines_df.where(
            f"{_CATALOG_FILTER} OR {_STATEMENT_FILTER} OR {_QUARANTINE_FILTER}"
        )
        lines_df = materialize_partitioned(relevant_df, "kind")
        log_parts_df = materialize_as_table(
            lines_df.groupBy("app_id", "part").agg(*exprs(*_PART_SUMMARY))
        )
        settings_df, connections_df = run_concurrently(
            self.spark,
            lambda: self._static_for("app_settings", log_parts_df),
            lambda: self._static_for("connections", log_parts_df),
        )
        (entities_df, catalog_keys_df, rejected_df), (
            statements,
            affected_processes_df,
        ) = run_concurrently(
            self.spark,
            lambda: self._fold_catalog(lines_df, log_parts_df, settings_df, batch_id),
            lambda: self._touched_statements(
                lines_df, log_parts_df, settings_df, connections_df, batch_id
            ),
        )
        process_keys_df = affected_processes_df.selectExpr(
            "'spark_process' AS type_name", "process_qn AS qualified_name"
        )
        entities_df = entities_df.select(*_ENTITY).union(
            filter_affected_rows(statements.process_entities(), process_keys_df).select(
                *_ENTITY
            )
        )
        edges_df = filter_affected_rows(
            statements.lineage_edges(), affected_processes_df
        )
        malformed_df = lines_df.where(_QUARANTINE_FILTER).selectExpr(
            "line_id", "'malformed_line' reason", "line detail"
        )
        run_concurrently(
            self.spark,
            lambda: self.edges.upsert(edges_df, batch_id, retire=affected_processes_df),
            lambda: self.quarantine.append(malformed_df.union(rejected_df), batch_id),
            lambda: self.stored.upsert(
                entities_df, batch_id, retire=catalog_keys_df.union(process_keys_df)
            ),
        )

    def _static_for(self, table_name: str, log_parts_df: DataFrame) -> DataFrame:
        """Filter a static table to the batch's applications to avoid broadcasting the whole table in every join."""
        return materialize_as_table(
            filter_affected_rows(self.static[table_name], log_parts_df.select("app_id"))
        )

    def _fold_catalog(
        self,
        lines_df: DataFrame,
        log_parts_df: DataFrame,
        settings_df: DataFrame,
        batch_id: int,
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Apply the batch's catalog events and return the updated entities, affected keys and rejected events."""
        self._clocks.append(
            log_parts_df.select("app_id", "part", "stated_at"), batch_id
        )
        prior_parts_window = "PARTITION BY app_id ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        timestamps_df = filter_affected_rows(
            self._clocks.read(near=log_parts_df), log_parts_df.select("app_id")
        )
        timestamps_df = timestamps_df.selectExpr(
            "app_id", "part", f"max(stated_at) OVER ({prior_parts_window}) AS earlier"
        )
        relevant_df = lines_df.where(_CATALOG_FILTER).drop("line")
        catalog_lines_df = (
            Timeline.of(relevant_df, ["app_id", "part"], ["line_id"])
            .scan(in_part=max_before("stated_at"))
            .rows.where("kind = 'catalog'")
            .join(timestamps_df, ["app_id", "part"])
            .selectExpr(
                "*",
                f"{_EVENT_KEY} AS event_id",
                "nvl(greatest(in_part, earlier), timestamp_millis(0)) AS ts",
            )
        )
        events_df = materialize_as_table(
            catalog_events.classify_events(catalog_lines_df, settings_df)
        )
        rejected_df = catalog_events.get_rejected_events(events_df).selectExpr(
            "bigint(right(event_id, 19))", "reason", "detail"
        )
        return *self._catalog.add(events_df, batch_id), rejected_df

    def _touched_statements(
        self,
        lines_df: DataFrame,
        log_parts_df: DataFrame,
        settings_df: DataFrame,
        connections_df: DataFrame,
        batch_id: int,
    ) -> tuple[LoggedStatements, DataFrame]:
        """Return the statements affected by the batch, built from all their lines so far, and their ``process_qn``."""
        incoming_df = lines_df.where(_STATEMENT_FILTER)
        self._lines.append(
            incoming_df.select("line_id", "kind", *EXECUTION_KEY, "root_id", "line"),
            batch_id,
        )
        log_parts_df = log_parts_df.where("has_statements")
        stored_lines_df = self._lines.read(near=log_parts_df)
        starts_df = materialize_as_table(
            _flag_affected_starts(stored_lines_df, incoming_df, log_parts_df)
        )
        roots_df = starts_df.where("touched").select("app_id", "root_id")
        log_df = materialize_as_table(
            _get_execution_lines(
                stored_lines_df, filter_affected_rows(starts_df, roots_df)
            )
        )
        statements = LoggedStatements(
            log_df, settings_df, connections_df, self.stock_logs, described=True
        )
        return (
            statements,
            roots_df.selectExpr("app_id || '.' || root_id AS process_qn").distinct(),
        )


def _flag_affected_starts(
    stored_lines_df: DataFrame, incoming_df: DataFrame, log_parts_df: DataFrame
) -> DataFrame:
    """Return the SQL starts of the batch's applications, flagged ``touched`` if an execution or app start line arrived."""
    apps_df = log_parts_df.groupBy("app_id").agg(
        *exprs("bool_or(has_introduction) AS introduced")
    )
    executions_df = incoming_df.selectExpr(*EXECUTION_KEY, "true AS arrived").distinct()
    starts_df = join_skewed_to_aggregate(
        stored_lines_df.where("kind = 'sql_start' AND root_id IS NOT NULL"),
        apps_df,
        "app_id",
    )
    return join_skewed_to_aggregate(
        starts_df, executions_df, EXECUTION_KEY, "left"
    ).selectExpr(
        *EXECUTION_KEY, "root_id", "introduced OR arrived IS NOT NULL AS touched"
    )


def _get_execution_lines(
    stored_lines_df: DataFrame, executions_df: DataFrame
) -> DataFrame:
    """Return the lines of the given executions and their application start lines in a single scan."""
    join_key_expr = (
        f"IF({_IS_APP_START}, 'application', string(execution_id)) AS subject"
    )
    keys_df = executions_df.selectExpr(
        "app_id", "explode(array('application', string(execution_id))) AS subject"
    )
    return filter_affected_rows(
        stored_lines_df.selectExpr("*", join_key_expr), keys_df
    ).select("line_id", "app_id", "line")

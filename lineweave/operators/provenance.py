"""Temporal analysis of the processes that read and write each dataset.

Every function takes the output of ``processes.process_datasets`` and scans it more than once.
"""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, times
from lineweave.functions.entities import ENTITY_KEY_COLUMNS
from lineweave.functions.paths import IS_FILE
from lineweave.plans.joins import explode_range, join_skewed_to_aggregate
from lineweave.plans.staging import materialize
from lineweave.plans.timeline import Timeline, previous_non_null, running_count

IS_WRITE = "role != 'input'"


def find_last_writers(datasets: DataFrame) -> DataFrame:
    """Return each input row with the ``writer`` that last finished writing the dataset before the reader started."""
    extra_columns = [
        column
        for column in datasets.columns
        if column not in (*ENTITY_KEY_COLUMNS, "process_qn", "role", "started_at")
    ]
    payload_columns = ["process_qn", *extra_columns]
    # No value is shuffled twice. On timestamp ties, sorting by `write` puts reads first, then writes ordered by process.
    events = datasets.selectExpr(
        *ENTITY_KEY_COLUMNS,
        f"IF({IS_WRITE}, ended_at, started_at) AS moment",
        f"IF({IS_WRITE}, struct({', '.join(payload_columns)}), NULL) AS write",
        *(f"IF({IS_WRITE}, NULL, {column}) AS {column}" for column in payload_columns),
    )
    return (
        Timeline.of(events, ENTITY_KEY_COLUMNS, ["moment", "write", "process_qn"])
        .scan(writer=previous_non_null("write"))
        .rows.where("write IS NULL")
        .selectExpr("*", "'input' AS role", "moment AS started_at")
        .selectExpr(
            *datasets.columns,
            "writer",
            f"{times.seconds_between('writer.ended_at', 'started_at')} AS age_seconds",
        )
    )


def compute_job_dependencies(datasets: DataFrame) -> DataFrame:
    """Return read counts and data freshness for each pair of jobs where one read data last written by the other."""
    # A reader's name only acts as a salt to spread same-timestamp reads across slices, so its last digits suffice.
    truncated_qn = f"IF({IS_WRITE}, process_qn, right(process_qn, 2))"
    accesses = datasets.where(f"{IS_WRITE} OR job IS NOT NULL").withColumn(
        "process_qn", *exprs(truncated_qn)
    )
    return (
        find_last_writers(accesses)
        .where("writer.job != job")
        .groupBy(*exprs("writer.job AS producer_job", "job AS consumer_job"))
        .agg(
            *exprs(
                "count(*) AS n_handovers",
                "count(DISTINCT type_name, qualified_name) AS n_datasets",
                "min(age_seconds) AS min_age_seconds",
                "max(age_seconds) AS max_age_seconds",
            )
        )
    )


def find_stale_datasets(datasets: DataFrame) -> DataFrame:
    """Return the datasets whose latest build read an input that has since been updated."""
    last_writes = (
        datasets.where(IS_WRITE)
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(*exprs("max(struct(ended_at, process_qn)) AS last"))
    )
    stale_builds = (
        join_skewed_to_aggregate(
            datasets.where(f"NOT {IS_WRITE}"), last_writes, ENTITY_KEY_COLUMNS
        )
        .where("last.ended_at > ended_at")
        .groupBy(*exprs("process_qn AS built_by"))
        .agg(
            *exprs(
                "count(*) AS n_newer_inputs", "max(last.ended_at) AS newest_input_at"
            )
        )
    )
    latest_builds = last_writes.selectExpr(
        *ENTITY_KEY_COLUMNS, "last.process_qn AS built_by", "last.ended_at AS built_at"
    )
    return join_skewed_to_aggregate(latest_builds, stale_builds, "built_by").selectExpr(
        *latest_builds.columns,
        "n_newer_inputs",
        "newest_input_at",
        f"{times.seconds_between('built_at', 'newest_input_at')} AS behind_seconds",
    )


def detect_source_drift(datasets: DataFrame) -> DataFrame:
    """Return the non-file sources added or removed between consecutive writes of each dataset."""
    transition_columns = [*ENTITY_KEY_COLUMNS, "process_qn", "previous_qn", "ended_at"]
    consecutive_writes = (
        Timeline.of(
            datasets.where(IS_WRITE), ENTITY_KEY_COLUMNS, ["ended_at", "process_qn"]
        )
        .scan(previous_qn=previous_non_null("process_qn"))
        .rows.where("previous_qn IS NOT NULL")
        .selectExpr(
            *transition_columns,
            "stack(2, process_qn, 1, previous_qn, -1) AS (reader, sign)",
        )
    )
    sources = datasets.where(f"NOT {IS_WRITE} AND NOT {IS_FILE}").selectExpr(
        "process_qn AS reader",
        "type_name AS source_type",
        "qualified_name AS source_qn",
    )
    return (
        consecutive_writes.join(sources, "reader")
        .groupBy(*transition_columns, "source_type", "source_qn")
        .agg(*exprs("sum(sign) AS balance"))
        .where("balance != 0")
        .selectExpr(
            *ENTITY_KEY_COLUMNS,
            "process_qn",
            "source_type",
            "source_qn",
            "IF(balance > 0, 'added', 'removed') AS change",
            "previous_qn",
            "ended_at AS changed_at",
        )
    )


def find_write_conflicts(datasets: DataFrame) -> DataFrame:
    """Return pairs of concurrent writes to the same dataset by different applications.

    A dataset's writes are ranked by start time, so those starting during a given write form a range of
    ranks. Consecutive writes by one application form a group (``turn``), and each write skips its own
    application's groups entirely. The cost therefore scales with the conflicts, not with all pairs of writes.
    """
    writes = _rank_writes(datasets)
    write_groups = writes.groupBy(
        *exprs(*ENTITY_KEY_COLUMNS, "turn AS other_turn", "app_id AS other_app")
    ).agg(*exprs("min(number) AS turn_from", "max(number) AS turn_to"))
    other_writes = writes.selectExpr(
        *ENTITY_KEY_COLUMNS,
        "number AS other_number",
        "struct(process_qn, started_at, ended_at) AS other",
    )
    return (
        writes.transform(explode_range, "turn + 1", "last_turn", "other_turn")
        .join(write_groups, [*ENTITY_KEY_COLUMNS, "other_turn"])
        .where("other_app != app_id")
        .transform(
            explode_range, "turn_from", "least(turn_to, last_number)", "other_number"
        )
        .join(other_writes, [*ENTITY_KEY_COLUMNS, "other_number"])
        .selectExpr(
            *ENTITY_KEY_COLUMNS,
            "least(process_qn, other.process_qn) AS process_a",
            "greatest(process_qn, other.process_qn) AS process_b",
            "other.started_at AS overlap_from",
            "least(ended_at, other.ended_at) AS overlap_to",
        )
    )


def _rank_writes(datasets: DataFrame) -> DataFrame:
    """Return each write's rank (``number``) and group (``turn``), and those of the last write to start before it ends."""
    write_columns = [
        *ENTITY_KEY_COLUMNS,
        "process_qn",
        "app_id",
        "started_at",
        "ended_at",
    ]
    events = datasets.where(f"{IS_WRITE} AND started_at < ended_at").selectExpr(
        *write_columns,
        "stack(2, started_at, true, ended_at, false) AS (moment, starts)",
    )
    return materialize(
        Timeline.of(
            events, ENTITY_KEY_COLUMNS, ["moment", "starts", "app_id", "process_qn"]
        )
        .scan(app_before=previous_non_null("IF(starts, app_id, NULL)"))
        .scan(
            number=running_count("starts"),
            turn=running_count("starts AND NOT app_id <=> app_before"),
        )
        .rows.groupBy(*write_columns)
        .agg(*exprs("min(number)", "max(number)", "min(turn)", "max(turn)"))
        .toDF(*write_columns, "number", "last_number", "turn", "last_turn")
    )

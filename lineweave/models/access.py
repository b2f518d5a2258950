"""Rank reads and exports by how far they deviate from the usual access patterns of their user and job.

A *visit* aggregates one user and job's access to one dataset family on one day. Its anomaly level is 1
if the actor accesses that family on no other day, and 2 if the same holds for the family's area. Its
surprisal measures how rarely the actor reaches that level: high for a nightly job, low for an analyst
who runs ad hoc queries.
"""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, times
from lineweave.functions.paths import IS_LOCATION
from lineweave.functions.tables import IS_TABLE
from lineweave.operators import mentions
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import materialize
from lineweave.plans.timeline import with_global_index

EXPORT_BONUS_BITS = 2.0

# A dataset's family is its name without partition directories, file name and digits, which change on
# every run. The family's area is its database or parent directory.
_FOLDER = r"regexp_replace(qualified_name, r'(?s)/[^/]*=.*|(?<=[^/])/[^/]*\.[^/]*\z|/+\z', '')"
_FAMILY = f"regexp_replace(IF({IS_LOCATION}, {_FOLDER}, qualified_name), '[0-9]+', '#')"
_AREA = rf"""
    CASE WHEN {IS_LOCATION} THEN regexp_replace(family, r'/[^/]*\z', '')
         WHEN type_name = 'spark_table' THEN regexp_replace(family, r'\.[^.]*\z', '')
         ELSE regexp_extract(family, '^[^.:]*', 0) END"""

_VISIT_KEY = ["day", "exec_user", "job", "access", "type_name", "family"]

_REASON = """
    CASE WHEN user_stray = 2 AND job_stray = 2 THEN 'area_new_to_user_and_job'
         WHEN user_stray = 2 THEN 'area_new_to_user'
         WHEN job_stray = 2 THEN 'area_new_to_job'
         ELSE 'new_dataset_in_usual_area' END"""


def score_unusual_access(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Return anomalous visits ranked by ``score`` (surprisal in bits), each with an example execution."""
    visits = materialize(_aggregate_visits(runs, plan_nodes))
    user_anomalies = _find_anomalous_visits(visits, "exec_user").toDF(
        "visit", "user_stray", "user_surprise"
    )
    job_anomalies = _find_anomalous_visits(visits, "job").toDF(
        "visit", "job_stray", "job_surprise"
    )
    score_expr = f"(nvl(user_surprise, 0) + nvl(job_surprise, 0)) / 2 + IF(access = 'export', {EXPORT_BONUS_BITS}D, 0)"
    scored = visits.join(
        user_anomalies.join(job_anomalies, "visit", "full"), "visit"
    ).selectExpr("*", f"{score_expr} AS score")
    ranked = with_global_index(
        scored.selectExpr("*", "-score AS fit"), ["fit", *_VISIT_KEY], "above"
    )
    return ranked.selectExpr(
        "above + 1 AS place",
        "score",
        f"{_REASON} AS reason",
        *_VISIT_KEY[:-1],
        "example.*",
        "n_executions",
    )


def _aggregate_visits(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Aggregate dataset reads and exports (writes outside the catalogs) into visits."""
    passthrough_columns = ("exec_user", "app_name", "ended_at")
    reads = mentions.get_input_datasets(
        runs, plan_nodes, *passthrough_columns
    ).selectExpr("*", "'read' AS access")
    exports = (
        mentions.get_output_datasets(runs, *passthrough_columns)
        .where(f"NOT {IS_TABLE}")
        .selectExpr("*", "'export' AS access")
    )
    example_expr = "min(struct(execution_id, qualified_name))"
    return (
        reads.union(exports)
        .selectExpr(
            "*",
            f"{times.utc_date('ended_at')} AS day",
            "app_name AS job",
            f"{_FAMILY} AS family",
        )
        .groupBy(*_VISIT_KEY)
        .agg(
            *exprs(
                "count(DISTINCT execution_id) AS n_executions",
                f"{example_expr} AS example",
            )
        )
        .selectExpr("*", f"{_AREA} AS area", "monotonically_increasing_id() AS visit")
    )


def _find_anomalous_visits(visits: DataFrame, actor_column: str) -> DataFrame:
    """Return the anomalous visits of non-null actors, with their anomaly level (1 or 2) and surprisal."""
    visit_scopes = visits.where(f"{actor_column} IS NOT NULL").selectExpr(
        "visit",
        "day",
        f"xxhash64({actor_column}) AS actor",
        f"explode(array(xxhash64({actor_column}, access, area), xxhash64({actor_column}, access, type_name, family))) AS place",
    )
    scope_stats = visit_scopes.groupBy("place").agg(
        *exprs("min(day) = max(day) AS one_off")
    )
    anomaly_levels = (
        join_skewed_to_aggregate(visit_scopes, scope_stats, "place")
        .groupBy("visit", "actor")
        .agg(*exprs("count_if(one_off) AS stray"))
    )
    anomaly_rates = anomaly_levels.groupBy("actor").agg(
        *exprs("avg(int(stray > 0)) AS at_all", "avg(int(stray = 2)) AS far")
    )
    anomalies = join_skewed_to_aggregate(
        anomaly_levels.where("stray > 0"), anomaly_rates, "actor"
    )
    return anomalies.selectExpr(
        "visit", "stray", "log2(1 / IF(stray = 2, far, at_all)) AS surprise"
    )

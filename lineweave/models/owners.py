"""Suggest table owners using a weighted vote of similar tables and each table's top writer and reader.

Votes are leave-one-out: a table's own owner is excluded from the counts used for that table. Agreement
with the known owners therefore measures quality without label leakage, and disagreement flags
questionable owners.
"""

from pyspark.sql import DataFrame

from lineweave.functions import exprs, tables
from lineweave.operators import mentions
from lineweave.operators.definitions import TABLE_KEY
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import materialize

# Groups of tables that tend to share an owner, as (grouping expressions, vote weight).
PEER_GROUPS = [
    (["catalog_key", "db"], 3.0),
    (["catalog_key", "db", "main_writer.user"], 1.5),
    (["catalog_key", "db", "table_type", "provider"], 0.5),
    (["lower(db)"], 0.5),
    (["main_writer.user"], 0.5),
    (["catalog_key"], 0.1),
]
WRITER_WEIGHT = 1.2
READER_WEIGHT = 0.3


def suggest_owners(
    catalog_tables: DataFrame, runs: DataFrame, plan_nodes: DataFrame
) -> DataFrame:
    """Return one row per crawled table with its ``known_owner``, ``suggested_owner`` and ``confidence``."""
    table_features = materialize(
        catalog_tables.selectExpr("*", "db AS db_name", "tbl AS table_name")
        .join(_get_top_users(runs, plan_nodes), TABLE_KEY, "left")
        .selectExpr(
            "table_id",
            "nullif(owner, '') AS known_owner",
            "catalog_key",
            "db",
            "table_type",
            "provider",
            "main_writer",
            "main_reader",
        )
    )
    user_votes = table_features.selectExpr(
        "table_id",
        f"""stack(2, main_writer.user, {WRITER_WEIGHT}D, main_writer.share,
                     main_reader.user, {READER_WEIGHT}D, main_reader.share) AS (candidate, weight, share)""",
    )
    best_candidates = (
        _compute_peer_votes(table_features)
        .unionByName(user_votes.where("candidate IS NOT NULL"))
        .groupBy("table_id", "candidate")
        .agg(
            *exprs(
                f"{_exact_sum('weight * share')} AS support",
                f"{_exact_sum('weight')} AS weight",
            )
        )
        .groupBy("table_id")
        .agg(
            *exprs(
                "min(struct(-support, candidate)).candidate AS suggested_owner",
                "double(max(support) / greatest(sum(weight), 1)) AS confidence",
            )
        )
    )
    return table_features.join(best_candidates, "table_id", "left").selectExpr(
        "table_id",
        "known_owner",
        "suggested_owner",
        "nvl(confidence, 0D) AS confidence",
    )


def evaluate_suggestions(suggestions: DataFrame) -> DataFrame:
    """Compute accuracy on tables with a known owner and coverage on tables without one."""
    return suggestions.selectExpr(
        "count(known_owner) AS n_labelled",
        "avg(int(suggested_owner <=> known_owner)) FILTER (WHERE known_owner IS NOT NULL) AS accuracy",
        "avg(int(suggested_owner IS NOT NULL)) FILTER (WHERE known_owner IS NULL) AS coverage",
    )


def _exact_sum(value_expr: str) -> str:
    """Build a decimal sum expression. Decimal sums are order-independent, so ties don't depend on partitioning."""
    return f"sum(CAST({value_expr} AS decimal(8, 6)))"


def _get_top_users(runs: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Return each table's most frequent writer and reader, with their shares of its writes and reads."""

    def top_user_expr(condition: str) -> str:
        user_expr = f"(min(struct(-n, exec_user)) FILTER (WHERE {condition})).exec_user"
        return f"struct({user_expr} AS user, max(n) FILTER (WHERE {condition}) / sum(n) FILTER (WHERE {condition}) AS share)"

    runs_with_user = runs.where("tracked AND exec_user != ''")
    return (
        mentions.get_all_references(
            runs_with_user, plan_nodes.where("tbl IS NOT NULL"), "exec_user"
        )
        .where("kind = 'table'")
        .selectExpr(
            "*",
            f"{tables.resolve_database('container')} AS db_name",
            f"{tables.normalize_identifier('item')} AS table_name",
        )
        .groupBy(*TABLE_KEY, "is_input", "exec_user")
        .agg(*exprs("count(DISTINCT execution_id) AS n"))
        .groupBy(*TABLE_KEY)
        .agg(
            *exprs(
                f"{top_user_expr('NOT is_input')} AS main_writer",
                f"{top_user_expr('is_input')} AS main_reader",
            )
        )
    )


def _compute_peer_votes(table_features: DataFrame) -> DataFrame:
    """Compute a vote per table and peer group for the most common owner among the group's other tables.

    Leaving one table out can only promote the runner-up, so two candidates per group are enough.
    """
    group_structs = ", ".join(
        f"struct({group_id} AS grouping, array({', '.join(key_exprs)}) AS traits, {weight}D AS weight)"
        for group_id, (key_exprs, weight) in enumerate(PEER_GROUPS)
    )
    group_key = ["grouping", "traits"]
    memberships = table_features.selectExpr(
        "table_id", "known_owner", f"inline(array({group_structs}))"
    )
    memberships = memberships.where("forall(traits, trait -> trait IS NOT NULL)")
    vote_counts = (
        memberships.where("known_owner IS NOT NULL")
        .groupBy(*exprs(*group_key, "known_owner AS candidate"))
        .agg(*exprs("count(*) AS votes"))
    )
    rank_expr = "row_number() OVER (PARTITION BY grouping, traits ORDER BY votes DESC, candidate)"
    top_candidates = (
        vote_counts.selectExpr("*", f"{rank_expr} AS place")
        .where("place <= 2")
        .join(
            vote_counts.groupBy(*group_key).agg(*exprs("sum(votes) AS voters")),
            group_key,
        )
    )
    return (
        join_skewed_to_aggregate(memberships, top_candidates, group_key)
        .selectExpr(
            "*",
            "(votes - int(candidate <=> known_owner)) / (voters - int(known_owner IS NOT NULL) + 1) AS share",
        )
        .where("share > 0")
        .groupBy("table_id", "grouping", "weight")
        .agg(
            *exprs(
                "min(struct(-share, candidate)).candidate AS candidate",
                "max(share) AS share",
            )
        )
        .drop("grouping")
    )

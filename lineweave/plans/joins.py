"""Equi-join implementations of lookups that would otherwise be skewed or quadratic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions import exprs, evaluate_once

_STRIDE = 4096


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly stops Spark from coalescing partitions that only appear small.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def force_reshuffle(rows: DataFrame, key: str | list[str]) -> DataFrame:
    """Hide the existing partitioning by ``key`` from the optimizer, so that a join on it reshuffles ``rows``.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. Otherwise the
    join would reuse the partitioning of an upstream aggregation or join and process a hot key in one task.
    """
    column = key if isinstance(key, str) else key[-1]
    return rows.withColumn(column, F.expr(evaluate_once(column)))


def join_skewed_to_aggregate(
    rows: DataFrame, aggregate: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to an aggregate grouped by the join key."""
    return rows.join(force_reshuffle(aggregate, on), on, how)


def join_without_broadcast(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_skewed_to_aggregate``, but force a sort-merge join so that neither side is broadcast.

    Spark estimates sizes from compressed files and ignores exploded rows, so it can underestimate a feed.
    """
    return left.join(force_reshuffle(right, on).hint("merge"), on, how)


def first_per_key(rows: DataFrame, key: list[str], order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per key, using partial aggregation before the shuffle."""
    return _one_per_key(rows, key, "min_by", order_by)


def last_per_key(rows: DataFrame, key: list[str], order_by: str) -> DataFrame:
    """Keep the row with the largest ``order_by`` per key, using partial aggregation before the shuffle."""
    return _one_per_key(rows, key, "max_by", order_by)


def _one_per_key(
    rows: DataFrame, key: list[str], agg_func: str, order_by: str
) -> DataFrame:
    value_columns = ", ".join(
        f"`{column}`" for column in rows.columns if column not in key
    )
    deduplicated = rows.groupBy(*key).agg(
        F.expr(f"{agg_func}(struct({value_columns}), {order_by}) AS chosen")
    )
    return deduplicated.selectExpr(*key, "chosen.*")


def explode_range(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, splitting long ranges across tasks."""
    return (
        rows.where(f"{first} <= {last}")
        .selectExpr("*", f"explode(sequence({first}, {last}, {_STRIDE})) AS _from")
        .repartition(get_shuffle_partitions(rows))
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {_STRIDE - 1}, {last}))) AS {name}",
        )
        .drop("_from")
    )


def join_innermost_folder(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Join each file (``qualified_name``) to the longest ``folder`` that equals or contains it.

    A path has few ancestors, so they are exploded and matched with an equi-join. ``folders`` must have
    one row per folder; unmatched files are dropped.
    """
    ancestors = (
        files.select("qualified_name")
        .distinct()
        .selectExpr(
            "*", "explode(sequence(1, size(split(qualified_name, '/')))) AS depth"
        )
        .selectExpr("*", "substring_index(qualified_name, '/', depth) AS folder")
    )
    longest_matches = (
        join_skewed_to_aggregate(ancestors, folders, "folder")
        .groupBy("qualified_name")
        .agg(*exprs(f"max_by(struct({', '.join(folders.columns)}), depth) AS found"))
        .selectExpr("qualified_name", "found.*")
    )
    return join_skewed_to_aggregate(files, longest_matches, "qualified_name")

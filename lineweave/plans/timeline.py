"""Skew-tolerant ordered scans per key: lag, lead, running sum and running maximum.

A window function sorts all rows of a key in one task, so it is applied directly only to keys of moderate
size. Hot keys are range-partitioned into equal-sized slices, regardless of their time distribution.
Each slice is scanned independently, then combined with one summary row per neighbouring slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from lineweave.functions import exprs
from lineweave.plans.joins import get_shuffle_partitions
from lineweave.plans.staging import materialize

HOT_KEY_SETTING = "spark.lineweave.hotKeyRows"
HOT_KEY_ROWS = 100_000
_LISTED_KEYS = 1000


class Scan(NamedTuple):
    """SQL templates that define a window computation over a timeline."""

    value: str
    within_slice: str
    slice_summary: str
    across_slices: str
    combined: str


def previous_non_null(value: str) -> Scan:
    """Return a scan for the last non-null ``value`` strictly before the current row."""
    return _nearest_non_null(value, "lag", "max_by")


def next_non_null(value: str) -> Scan:
    """Return a scan for the first non-null ``value`` strictly after the current row."""
    return _nearest_non_null(value, "lead", "min_by")


def running_count(condition: str = "true") -> Scan:
    """Return a scan that counts rows matching ``condition``, up to and including the current row."""
    return running_sum(f"IF({condition}, 1L, 0L)")


def running_sum(value: str) -> Scan:
    """Return a scan that sums ``value``, which must not be null, up to and including the current row."""
    return Scan(
        value,
        within_slice="sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        slice_summary="sum({value})",
        across_slices="sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        combined="{own} + nvl({carried}, 0)",
    )


def max_before(value: str) -> Scan:
    """Return a scan for the maximum non-null ``value`` strictly before the current row."""
    preceding_max = (
        "max({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return Scan(
        value,
        preceding_max,
        "max({value})",
        preceding_max,
        "greatest({own}, {carried})",
    )


def _nearest_non_null(value: str, offset_func: str, agg_func: str) -> Scan:
    offset_template = offset_func + "({value}) IGNORE NULLS OVER ({window})"
    summary_template = (
        agg_func + "({value}, struct({order})) FILTER (WHERE ({value}) IS NOT NULL)"
    )
    return Scan(
        value,
        offset_template,
        summary_template,
        offset_template,
        "nvl({own}, {carried})",
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted ascending by ``order``. Null keys are grouped like any other value."""

    key: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Timeline:
        """Detect and slice hot keys. This triggers an action on ``df``, so materialize expensive inputs first."""
        threshold = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
        key_hash = f"xxhash64({', '.join(key)})"
        hot_keys = (
            df.groupBy(*exprs(key_hash))
            .count()
            .where(f"count > {threshold}")
            .take(_LISTED_KEYS + 1)
        )
        if not hot_keys:
            return cls(key, order, df, None)
        # Slicing is correct for any key, so slice them all if there are too many hot keys for an IN list.
        is_hot = (
            f"{key_hash} IN ({', '.join(f'{row[0]}L' for row in hot_keys)})"
            if len(hot_keys) <= _LISTED_KEYS
            else "true"
        )
        sliced = (
            df.where(is_hot)
            .repartitionByRange(get_shuffle_partitions(df), *key, *order)
            .selectExpr("*", "spark_partition_id() AS _slice")
        )
        return cls(key, order, df.where(f"NOT {is_hot}"), sliced)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def scan(self, **scans: Scan) -> Timeline:
        """Add one new column per scan."""
        ordinary = self._scan_within(self.ordinary, self.key, scans)
        sliced = (
            None
            if self.sliced is None
            else self._scan_slices(materialize(self.sliced), scans)
        )
        return replace(self, ordinary=ordinary, sliced=sliced)

    def where(self, condition: str) -> Timeline:
        return self._transform(lambda df: df.where(condition))

    def adding(self, *expressions: str) -> Timeline:
        """Add columns from row-level expressions; one of them may be a generator."""
        return self._transform(lambda df: df.selectExpr("*", *expressions))

    def split_by(self, *columns: str) -> Timeline:
        """Add ``columns`` to the partition key of subsequent scans."""
        return replace(self, key=[*self.key, *columns])

    def _transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        sliced = None if self.sliced is None else func(self.sliced)
        return replace(self, ordinary=func(self.ordinary), sliced=sliced)

    def _scan_within(
        self, df: DataFrame, key: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        window = _window_spec(key, self.order)
        columns = [
            f"{scan.within_slice.format(value=scan.value, window=window)} AS {name}"
            for name, scan in scans.items()
        ]
        return df.selectExpr("*", *columns)

    def _scan_slices(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        slice_key = [*self.key, "_slice"]
        order = ", ".join(self.order)
        cross_slice_window = _window_spec(self.key, ["_slice"])
        summary_exprs = []
        carry_exprs = []
        result_exprs = []
        for name, scan in scans.items():
            summary_exprs.append(
                f"{scan.slice_summary.format(value=scan.value, order=order)} AS {name}"
            )
            carry_exprs.append(
                f"{scan.across_slices.format(value=name, window=cross_slice_window)} AS _{name}"
            )
            result_exprs.append(
                f"{scan.combined.format(own=name, carried='_' + name)} AS {name}"
            )
        # Wrap the join key in a struct to make the comparison null-safe.
        join_key = f"struct({', '.join(slice_key)}) AS _slice_key"
        carry_values = (
            df.groupBy(*slice_key)
            .agg(*exprs(*summary_exprs))
            .selectExpr(join_key, *carry_exprs)
        )
        scanned = self._scan_within(
            df.selectExpr("*", join_key), ["_slice_key"], scans
        ).join(carry_values, "_slice_key")
        return scanned.selectExpr(*df.columns, *result_exprs)


def with_global_index(
    df: DataFrame, order: Sequence[str], index_column: str
) -> DataFrame:
    """Materialize ``df`` with a contiguous zero-based index in a total ``order``, regardless of its partitioning."""
    sparse_id_expr = f"monotonically_increasing_id() AS {index_column}"
    indexed = materialize(
        df.orderBy(*order).selectExpr(
            sparse_id_expr, "*", "spark_partition_id() AS _part"
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_part")
        .agg(*exprs(f"min({index_column})", "count(*)"))
        .collect()
    )
    start_indices = accumulate((size for *_, size in partition_stats), initial=0)
    offsets = {
        partition: start - min_id
        for (partition, min_id, _), start in zip(partition_stats, start_indices)
    }
    if not any(offsets.values()):
        return indexed.drop("_part")
    offset_literals = ", ".join(
        f"{offsets.get(partition, 0)}L" for partition in range(max(offsets) + 1)
    )
    return materialize(
        indexed.withColumn(
            index_column, *exprs(f"{index_column} + array({offset_literals})[_part]")
        ).drop("_part")
    )


def _window_spec(key: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}"

"""Output tables that support overwrite, append and upsert without deleting any files.

Each write goes to a new subdirectory of its table and is committed only once Spark writes ``_SUCCESS``
there. Readers therefore never see partial writes, and writing the same batch ID again is a no-op.
Each table supports only one writer at a time.
"""

import logging
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from lineweave.functions import exprs
from lineweave.plans.joins import join_skewed_to_aggregate
from lineweave.plans.staging import run_concurrently, new_scratch_path

_log = logging.getLogger(__name__)

# Matches the version number, write type, optional checksum of the partition expression, and a unique suffix.
_FOLDER_NAME = re.compile(r"/(-?\d+)-(full|delta|merged(\d+))-(?:by(\d+)-)?\w+$")

# Metadata columns in the deltas of a keyed table: the version number, whether the row supersedes earlier
# rows with the same key, and whether it is only a tombstone.
_METADATA_SCHEMA = StructType(
    [
        StructField("_version", LongType()),
        StructField("_retires", BooleanType()),
        StructField("_blank", BooleanType()),
    ]
)


class Version(NamedTuple):
    """A committed write. Within its partitions, it supersedes all earlier versions of a lower ``level``."""

    number: int
    is_full: bool
    level: int
    layout: int
    folders: dict[int, str]


@dataclass
class Table:
    """A snapshot of a table at the time it was opened, plus any writes made through this instance.

    The table consists of the latest full version and all later deltas. Every ``max_deltas`` deltas are
    compacted into one, the same number of compacted deltas into one at the next level, and so on. This
    keeps reads cheap, while write amplification grows only logarithmically with the number of batches.

    ``key`` lists the columns that upserts match on; it does not have to be unique.
    ``combine`` aggregates rows at read time, for tables whose batches append partial aggregates.
    ``partition`` is an integer SQL expression, constant per key. Partitions are read and compacted independently.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition: str = ""
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    schema: StructType | None = None
    max_deltas: int | None = 32
    _versions: list[Version] = field(init=False)

    def __post_init__(self) -> None:
        # Deduplicate versions in case several attempts at the same write were committed.
        committed_dirs = (
            path.removesuffix("/_SUCCESS")
            for path in glob_paths(self.spark, f"{self.folder}/*/_SUCCESS")
        )
        attempts = [
            self._version_in(path)
            for path in committed_dirs
            if _FOLDER_NAME.search(path)
        ]
        self._versions = sorted({version[:3]: version for version in attempts}.values())

    @property
    def numbers(self) -> list[int]:
        """The committed version numbers (batch IDs), oldest first."""
        return sorted({version.number for version in self._versions})

    @property
    def has_rows(self) -> bool:
        """Whether any write has created a partition. Until then, a partitioned table cannot infer its schema."""
        return any(version.folders for version in self._versions)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(self._placed(df), self._number_or_next(None), "full")

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` as batch ``batch_id``, unless that batch is already committed."""
        batch_id, self.schema = self._number_or_next(batch_id), _get_data_schema(df)
        if batch_id in self.numbers:
            return
        if self._versions and batch_id < self.numbers[-1]:
            raise ValueError(
                f"batch {batch_id} is older than the last one in {self.folder}"
            )
        self._write(self._placed(df), batch_id, "delta")
        if self.max_deltas:
            self._merge_crowded(batch_id)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        retire: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing existing rows that match its keys or, if given, the keys in ``retire`` instead."""
        batch_id = self._number_or_next(batch_id)
        replace_matching = bool(self._versions) and retire is None
        self.append(
            _build_delta(
                df, batch_id, replace_matching, retire if self._versions else None
            ),
            batch_id,
        )

    def read(
        self,
        as_of: int | None = None,
        near: DataFrame | None = None,
        since: int | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot at the latest version no greater than ``as_of``.

        ``near`` prunes the read to the partitions its rows belong to, and ``since`` to partitions >= that value.
        """
        partitions = {
            part
            for version in self._versions
            for part in version.folders
            if since is None or part >= since
        }
        if near is not None and len(partitions) > 1:
            partitions &= {
                part
                for (part,) in self._placed(near).select("_part").distinct().collect()
            }
        return self._content(self._visible(partitions, as_of))

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows added by a single append or upsert."""
        deltas = [
            version for version in self._versions if version[:3] == (batch_id, False, 0)
        ]
        return self._data(
            self._load(
                [path for version in deltas for path in version.folders.values()]
            )
        )

    def _visible(
        self, partitions: Collection[int], as_of: int | None = None
    ) -> list[Version]:
        """Return the versions needed to read ``partitions``, each limited to its active directories."""
        versions = [
            version
            for version in self._versions
            if as_of is None or version.number <= as_of
        ]
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        visible_versions, levels = [], dict.fromkeys(partitions, 0)
        for version in reversed(versions):
            parts = [
                part
                for part in version.folders
                if part in levels and version.level >= levels[part]
            ]
            if parts:
                visible_versions.append(
                    version._replace(
                        folders={part: version.folders[part] for part in parts}
                    )
                )
                levels |= dict.fromkeys(parts, version.level)
            if version.is_full:
                break
        return visible_versions

    def _merge_crowded(self, batch_id: int) -> None:
        for level in count(1):
            candidates = [
                version
                for version in self._visible(self._versions[-1].folders)
                if version.level < level
            ]
            version_counts = Counter(
                part for version in candidates for part in version.folders
            )
            parts_to_compact = [
                part
                for part, n_versions in version_counts.items()
                if n_versions >= self.max_deltas
            ]
            if not parts_to_compact:
                return
            candidates = [
                version
                for version in self._visible(parts_to_compact)
                if version.level < level
            ]
            compacted_df = self._placed(self._content(candidates))
            if self.key:
                delete_keys_df = (
                    self._load(_get_version_folders(candidates))
                    .where("_retires")
                    .drop(*_METADATA_SCHEMA.names)
                )
                delete_keys_df = self._placed(delete_keys_df).select(
                    *self.key, *(["_part"] if self.partition else [])
                )
                compacted_df = _build_delta(
                    compacted_df, batch_id, False, delete_keys_df.distinct()
                )
            self._write(compacted_df, batch_id, f"merged{level}")

    def _content(self, versions: list[Version]) -> DataFrame:
        df = self._load(_get_version_folders(versions))
        if self.key and len(versions) > 1:
            cutoffs_df = (
                df.where("_retires")
                .groupBy(*self.key)
                .agg(*exprs("max(_version) AS _since"))
            )
            df = join_skewed_to_aggregate(df, cutoffs_df, list(self.key), "left").where(
                "_since IS NULL OR _version >= _since"
            )
        return self.combine(self._data(df)) if self.combine else self._data(df)

    def _load(self, paths: list[str]) -> DataFrame:
        if self.schema is None:
            self.schema = _get_data_schema(
                self.spark.read.load(
                    _get_version_folders(self._versions)[-1:], self.file_format
                )
            )
        schema = StructType(
            self.schema.fields + (_METADATA_SCHEMA.fields if self.key else [])
        )
        return self.spark.read.load(paths, self.file_format, schema, **self.options)

    def _data(self, df: DataFrame) -> DataFrame:
        return (
            df.where("_blank IS NULL").selectExpr(*self.schema.names)
            if self.key
            else df
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if any(
            version.layout != zlib.crc32(self.partition.encode())
            for version in self._versions
        ):
            raise ValueError(f"{self.folder} was written with other partitions")
        return (
            df.selectExpr("*", f"{self.partition} AS _part") if self.partition else df
        )

    def _number_or_next(self, batch_id: int | None) -> int:
        return max(self.numbers, default=-1) + 1 if batch_id is None else batch_id

    def _write(self, df: DataFrame, batch_id: int, write_type: str) -> None:
        layout_tag = (
            f"by{zlib.crc32(self.partition.encode())}-" if self.partition else ""
        )
        version_dir = f"{self.folder}/{batch_id:06d}-{write_type}-{layout_tag}{uuid.uuid4().hex[:12]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            version_dir,
            self.file_format,
            partitionBy="_part" if self.partition else None,
            **self.options,
        )
        self.schema = _get_data_schema(df)
        self._versions.append(self._version_in(version_dir))
        _log.info("wrote %s", version_dir)

    def _version_in(self, version_dir: str) -> Version:
        batch_id, write_type, level, layout_checksum = _FOLDER_NAME.search(
            version_dir
        ).groups()
        partition_dirs = {0: version_dir}
        if layout_checksum:
            partition_dirs = {
                int(path.rpartition("=")[2]): path
                for path in glob_paths(self.spark, f"{version_dir}/_part=*")
            }
        return Version(
            int(batch_id),
            write_type == "full",
            int(level or 0),
            int(layout_checksum or 0),
            partition_dirs,
        )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any file system Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    )
    return sorted(status.getPath().toString() for status in statuses)


def _get_version_folders(versions: list[Version]) -> list[str]:
    return [path for version in versions for path in version.folders.values()]


def _build_delta(
    df: DataFrame, batch_id: int, replace_matching: bool, retire: DataFrame | None
) -> DataFrame:
    delta_df = df.selectExpr(
        "*", f"{batch_id}L AS _version", f"{replace_matching} AS _retires"
    )
    if retire is None:
        return delta_df
    tombstones_df = retire.selectExpr(
        "*", f"{batch_id}L AS _version", "true AS _retires", "true AS _blank"
    )
    return delta_df.unionByName(tombstones_df, allowMissingColumns=True)


def _get_data_schema(df: DataFrame) -> StructType:
    return StructType(
        [
            column
            for column in df.schema
            if column.name not in (*_METADATA_SCHEMA.names, "_part")
        ]
    )


class Warehouse:
    """A directory of output tables. Defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = str(root_dir or new_scratch_path(spark))

    def table(
        self, name: str, key_columns: Sequence[str] = (), **options: object
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", key_columns, **options)

    def publish(self, **dfs_by_table: DataFrame) -> DataFrame:
        """Overwrite each named table, then read back and return the first one."""
        tables = [self.table(name) for name in dfs_by_table]
        run_concurrently(
            self.spark,
            *(
                partial(table.replace, df)
                for table, df in zip(tables, dfs_by_table.values())
            ),
        )
        return tables[0].read()

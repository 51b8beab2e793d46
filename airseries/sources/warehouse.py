"""Append-only Parquet warehouse tables registered in the Spark catalog.

Each write adds a `batch=<number>-<label>` partition. Data is staged in a hidden directory and
committed by a rename, so readers never see a partial write. Labels make writes idempotent: a
restarted job skips any label that is already committed. Each table requires a single writer at a
time and a file system with atomic directory renames.

Compaction commits a `compacted/<version>` directory in the same way. It contains the merged rows
and all labels so far. Later batches are written there, so earlier ones are never listed again.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from airseries.functions.times import year_month_key
from airseries.operators.partitioning import prefilter_by_batch_keys
from airseries.session import default_settings
from airseries.sources import files

logger = logging.getLogger(__name__)

_BATCH = "batch"
_MONTH = "utc_month"
_VERSION = "written_in"
_COMPACTED = "compacted"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Use hidden paths so that a stream reading the table directory does not see duplicate rows.
_MERGED_ROWS = "_merged/rows"
_MERGED_RECORD = "_merged/record.json"
# With one open writer per month, tasks do not need to buffer and sort rows before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 24}


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table concurrently. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Layout:
    """Schema and storage layout of a table.

    With a `key`, writes are upserts: a batch's rows replace all earlier rows with the same key.
    If most keys are updated frequently, set `carry_every` to write a full snapshot of the
    current rows every that many batches, so that reads can skip older batches.

    Batches are partitioned by `partitions` and by the UTC month of `time_column`. A write
    triggers compaction once there are `compact_every` uncompacted batches, so the table's single
    writer keeps performance from degrading over time.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    carry_every: int | None = None
    partitions: tuple[str, ...] = ()
    time_column: str | None = None
    compact_every: int = 48


class Table:
    """A versioned warehouse table. Use `Warehouse.table` to get an instance."""

    def __init__(
        self, spark: SparkSession, name: str, location: str, layout: Layout
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)
        self._partitions = [
            *layout.partitions,
            *([_MONTH] if layout.time_column else []),
        ]
        self._labels: list[str] = []
        # The latest compaction version, the compaction version that stores each partition's
        # merged rows, and the partitions modified since the latest compaction.
        self._compacted = 0
        self._merged_in: dict[str, int] = {}
        self._touched: set[str] = set()

    def create(self) -> None:
        """Create the catalog table if it does not exist and register its existing batches."""
        if self.spark.catalog.tableExists(self.name):
            self._require_same_location()
        self.location = files.make_folder(self.spark, self.location)
        columns = [self.layout.schema, f"{_VERSION} int", f"{_BATCH} string"]
        columns += [f"{_MONTH} int"] if self.layout.time_column else []
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(columns)}) USING parquet"
            f" PARTITIONED BY ({', '.join([_BATCH, *self._partitions])})"
            f" LOCATION {_quote_sql_string(self.location)}"
        )
        self.labels()

    def labels(self) -> list[str]:
        """Return all batch labels in commit order.

        The file system is the source of truth. This also registers batches missing from the
        catalog because another process wrote them or a writer crashed just after its rename.
        """
        self._adopt_compaction()
        base_dir = self._home(self._compacted)
        while matches := files.list_folder(
            self.spark, base_dir, _format_batch_partition(len(self._labels) + 1, "*")
        ):
            partitions = self._list_partitions(f"{base_dir}/{matches[0]}")
            self._register(
                matches[0], dict.fromkeys(partitions, f"{base_dir}/{matches[0]}")
            )
            self._touched.update(partitions)
            self._labels.append(matches[0].partition("-")[2])
        return list(self._labels)

    def version(self) -> int:
        """Return the latest batch number, or 0 for a new table."""
        return len(self.labels())

    def read(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Read the current rows, or those written in the version range (`after`, `until`]."""
        version = self.version()
        return self._read_batches(after + 1, version if until is None else until)

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows added by one write, excluding superseded rows removed by compaction."""
        version = self.labels().index(label) + 1
        return self._read_batches(version, version)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current rows matching the months in `df` and, for a keyed table, its keys.

        This triggers an action on `df`, so materialize it first.
        """
        months = (
            df.select(year_month_key(col(self.layout.time_column))).distinct().collect()
        )

        def filter_matching(existing: DataFrame) -> DataFrame:
            existing = existing.filter(col(_MONTH).isin([month for (month,) in months]))
            keys = list(self.layout.key)
            return (
                prefilter_by_batch_keys(existing, df, keys).join(df, keys, "left_semi")
                if keys
                else existing
            )

        return self._read_batches(1, self.version(), filter_matching)

    def write(
        self, df: DataFrame, label: str | None = None, based_on: int | None = None
    ) -> str:
        """Append `df` as one batch and return its label. Writing an existing label is a no-op.

        `based_on` is the table version that `df` was derived from, and defaults to the current
        version. Raises `ConcurrentWriteError` if a newer version exists at commit time.
        """
        label = label or uuid.uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        if label in self.labels():
            logger.info("%s holds %s already", self.name, label)
            return label

        version = (self.version() if based_on is None else based_on) + 1
        staging_dir = f"{self.location}/_unfinished-{uuid.uuid4().hex}"
        self._require_free(version)
        with default_settings(df.sparkSession, _UNSORTED_WRITE_CONF):
            self._as_batch(df, version).write.partitionBy(self._partitions).parquet(
                staging_dir
            )
        self._require_free(version)
        files.rename(
            self.spark,
            staging_dir,
            f"{self._home(self._compacted)}/{_format_batch_partition(version, label)}",
        )
        logger.info("Wrote %s as version %d of %s", label, version, self.name)
        if self.version() - self._compacted >= self.layout.compact_every:
            self.compact()
        return label

    def compact(self) -> None:
        """Merge batches into fewer files, preserving the current rows, version and labels.

        Only partitions modified since the last compaction are rewritten. Compaction is atomic
        and idempotent: it has no effect until the final rename, and repeating it is a no-op.
        """
        version = self.version()
        if version == self._compacted:
            return
        predicates = (
            " AND ".join(_build_partition_predicates(partition, "<=>")) or "true"
            for partition in self._touched
        )
        df = self._scan(self._last_carry(version), version).filter(
            " OR ".join(predicates) or "false"
        )
        df = (self._newest(df) if self.layout.key else df).drop(_BATCH)

        staging_dir = f"{self.location}/_unfinished-{uuid.uuid4().hex}"
        rebalanced = df.hint("rebalance", *self._partitions)
        rebalanced.write.partitionBy(self._partitions).parquet(
            f"{staging_dir}/{_MERGED_ROWS}"
        )
        rewritten = dict.fromkeys(
            self._list_partitions(f"{staging_dir}/{_MERGED_ROWS}"), version
        )
        manifest = {"labels": self._labels, "merged_in": self._merged_in | rewritten}
        files.write_text(
            self.spark, f"{staging_dir}/{_MERGED_RECORD}", json.dumps(manifest)
        )
        files.make_folder(self.spark, f"{self.location}/{_COMPACTED}")
        self._require_free(version + 1)
        files.rename(self.spark, staging_dir, self._home(version))
        logger.info("Compacted %s at version %d", self.name, version)

    def _require_same_location(self) -> None:
        """Validate the catalog location so that reads and writes use the same directory."""
        metadata_json = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} AS JSON"
        ).first()[0]
        catalog_uri = files.get_qualified_uri(
            self.spark, json.loads(metadata_json)["location"]
        )
        if catalog_uri != files.get_qualified_uri(self.spark, self.location):
            raise ValueError(
                f"{self.name} lies in {catalog_uri}; choose another database name"
            )

    def _require_free(self, version: int) -> None:
        if self.version() >= version:
            raise ConcurrentWriteError(f"{self.name} has a version {version} already")

    def _as_batch(self, df: DataFrame, version: int) -> DataFrame:
        typed = df.select(self.schema.names).to(self.schema)
        batch = typed.withColumn(_VERSION, lit(version))
        if 1 < version == self._last_carry(version):
            existing = self._scan(self._last_carry(version - 1), version - 1)
            batch = self._newest(batch.unionByName(existing.select(batch.columns)))
        if self.layout.time_column:
            batch = batch.withColumn(
                _MONTH, year_month_key(col(self.layout.time_column))
            )
        return batch

    def _last_carry(self, version: int) -> int:
        """Return the version of the latest full-snapshot batch at or before `version`."""
        interval = self.layout.carry_every
        return version - (version - 1) % interval if interval else 1

    def _home(self, version: int) -> str:
        """Return the directory for the compaction at `version` and its subsequent batches."""
        return (
            f"{self.location}/{_COMPACTED}/{_format_version(version)}"
            if version
            else self.location
        )

    def _adopt_compaction(self) -> None:
        """Load and register the latest compaction if it is not already loaded."""
        compacted_dir = f"{self.location}/{_COMPACTED}"
        names = (
            files.list_folder(self.spark, compacted_dir)
            if files.exists(self.spark, compacted_dir)
            else []
        )
        latest_version = max(map(int, names), default=0)
        if latest_version == self._compacted:
            return
        manifest = json.loads(
            files.read_text(
                self.spark, f"{self._home(latest_version)}/{_MERGED_RECORD}"
            )
        )
        merged_in = manifest["merged_in"]
        base_dirs = {
            path: f"{self._home(version)}/{_MERGED_ROWS}"
            for path, version in merged_in.items()
        }
        self._register(f"{_BATCH}=merged-{latest_version}", base_dirs)
        self._labels, self._merged_in = manifest["labels"], merged_in
        self._compacted, self._touched = latest_version, set()

    def _register(self, batch: str, base_dirs: dict[str, str]) -> None:
        """Add a batch's partitions to the catalog, given each partition's base directory."""
        clauses = [
            f"PARTITION ({', '.join(_build_partition_predicates(batch + path, '='))}) LOCATION {_quote_sql_string(base_dir + path)}"
            for path, base_dir in base_dirs.items()
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _list_partitions(self, base_dir: str) -> list[str]:
        """List relative partition paths, such as '/year=2025/month=03', or '' if unpartitioned."""
        paths = [""]
        for _ in self._partitions:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in files.list_folder(self.spark, f"{base_dir}{path}", "*=*")
            ]
        return paths

    def _read_batches(
        self,
        min_version: int,
        max_version: int,
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read a pinned version range, so that later writes do not affect the result."""
        start_version = max(min_version, self._last_carry(max_version))
        df = self._scan(start_version, max_version).filter(
            f"{_VERSION} BETWEEN {min_version} AND {max_version}"
        )
        df = filter_fn(df) if filter_fn else df
        if self.layout.key and max_version > max(start_version, self._compacted):
            df = self._newest(df)
        return df.select(self.schema.names)

    def _scan(self, min_version: int, max_version: int) -> DataFrame:
        """Scan a version range, reading the merged rows in place of compacted batches."""
        first_uncompacted = max(min_version, self._compacted + 1)
        predicate = f"{_BATCH} >= '{_format_version(first_uncompacted)}' AND {_BATCH} < '{_format_version(max_version + 1)}'"
        if min_version <= self._compacted:
            predicate += f" OR {_BATCH} = 'merged-{self._compacted}'"
        return self.spark.table(self.name).filter(predicate)

    def _newest(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.layout.key).orderBy(desc(_VERSION))
        return df.withColumn("age", rank().over(window)).filter("age = 1").drop("age")


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables are stored under `root`."""

    spark: SparkSession
    database: str
    root: str

    def table(self, layout: Layout) -> Table:
        """Return the table for `layout`, creating the database and table if needed."""
        root = _quote_sql_string(files.make_folder(self.spark, self.root))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {root}")
        name = f"{self.database}.{layout.name}"
        location = f"{self.root}/{layout.name}"
        table = Table(self.spark, name, location, layout)
        table.create()
        return table


def _format_version(version: int) -> str:
    """Zero-pad a version so that batch names sort in commit order."""
    return f"{version:08}"


def _format_batch_partition(version: int, label: str) -> str:
    return f"{_BATCH}={_format_version(version)}-{label}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_partition_predicates(partition: str, operator: str) -> list[str]:
    """Build a SQL predicate for each `column=value` segment of a partition path."""
    return [
        f"{column} {operator} {'NULL' if value == _NULL_PARTITION_VALUE else _quote_sql_string(unquote(value))}"
        for column, _, value in (
            segment.partition("=") for segment in partition.split("/") if segment
        )
    ]

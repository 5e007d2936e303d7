"""Per-environment tables, stored as plain Parquet at `<root>/<environment>/<layer>/<name>`."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmart.operators.frames import create_literal_df
from starmart.sources.files import (
    MAX_FILES_PER_BATCH,
    HadoopFileSystem,
    file_stream_reader,
)
from starmart.tables import Table

_SUCCESS = "_SUCCESS"


class TableNotReadyError(RuntimeError):
    """Raised when a table was never written or its last write did not complete."""


class Warehouse:
    """Reads and writes declared tables. Concurrent writes to the same table are not supported."""

    def __init__(self, spark: SparkSession, root: str, environment: str = "dev"):
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.root = f"{root.rstrip('/')}/{environment}"
        self._is_repairing = False

    def path(self, table: Table, *parts: str) -> str:
        return "/".join([self.root, table.layer, table.name, *parts])

    def exists(self, table: Table) -> bool:
        return self.files.exists(self.path(table.versions, _SUCCESS))

    def create(self, table: Table) -> None:
        """Write the `_SUCCESS` marker if missing, making the table readable even when empty."""
        if not self.exists(table):
            self.files.write_text(self.path(table.versions, _SUCCESS))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current files. Rows appended later are not visible in the result."""
        if not self.exists(table):
            raise TableNotReadyError(
                f"{table} is missing or half written in {self.root}"
            )
        if table.versioned:
            return table.newest(self.read(table.versions)).drop("batch_id")
        reader = self.spark.read.schema(table.ddl)
        reader = reader.option("recursiveFileLookup", table.partition_by is None)
        return reader.parquet(self.path(table)).selectExpr(*table.columns)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table, regardless of its previous schema."""
        self._writer(table, df, "overwrite").save(self.path(table))

    def clear(self, table: Table) -> None:
        """Truncate the table, also removing its marker files and streaming checkpoint."""
        self.overwrite(table, create_literal_df(self.spark, table.columns, []))
        self.create(table)

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        writer = self._writer(table, df, "overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save(self.path(table))
        self.create(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to an unpartitioned table in a new subdirectory.

        This avoids Spark's append mode, which shares one `_temporary` directory between jobs and
        would commit a killed job's leftover files along with the output of its retry.
        """
        self._writer(table, df, "error").save(
            self.path(table, f"append_{uuid.uuid4().hex}")
        )
        self.create(table)

    def append_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Append a batch in its own subdirectory, which is overwritten on retry."""
        self._writer(table, df, "overwrite").save(self.path(table, f"batch_{batch_id}"))
        self.create(table)

    def batch_ids(self, table: Table) -> list[int]:
        """Return the IDs of batches committed by `append_batch`, in ascending order."""
        markers = self.files.glob(self.path(table, "batch_*", _SUCCESS))
        return sorted(
            int(re.findall(r"batch_(-?\d+)", marker)[-1]) for marker in markers
        )

    def read_batches(self, table: Table, batch_ids: Iterable[int]) -> DataFrame:
        batch_dirs = [self.path(table, f"batch_{batch_id}") for batch_id in batch_ids]
        return self.spark.read.schema(table.ddl).parquet(*batch_dirs)

    def has_unfinished_batch(self, table: Table) -> bool:
        return len(self.files.glob(self.path(table, "batch_*"))) > len(
            self.batch_ids(table)
        )

    def settled_batch_ids(self, table: Table) -> list[int]:
        """Return `batch_ids`, raising if a batch is incomplete, as its retry would duplicate rows."""
        self.require_repaired(table)
        if not self.exists(table) or self.has_unfinished_batch(table):
            raise TableNotReadyError(
                f"{table} is missing or has an unfinished batch in {self.root}"
            )
        return self.batch_ids(table)

    def mark(self, table: Table, name: str, value: int) -> None:
        """Record a value in the name of an empty marker file. Overwriting the table removes it."""
        self.files.write_text(self.path(table, f"_{name}_{value}"))

    def last_mark(self, table: Table, name: str) -> int | None:
        paths = self.files.glob(self.path(table, f"_{name}_*"))
        return max((int(path.rsplit("_", 1)[1]) for path in paths), default=None)

    @contextmanager
    def repairing(self, table: Table, repair_id: int) -> Iterator[None]:
        """Mark an append-only table as unavailable to other jobs until the repair succeeds."""
        self.mark(table, "REPAIRING", repair_id)
        self._is_repairing = True
        try:
            yield
        finally:
            self._is_repairing = False
        self.mark(table, "REPAIRED", repair_id)

    def unfinished_repair(self, table: Table) -> int | None:
        repair_id = self.last_mark(table, "REPAIRING")
        return (
            None
            if repair_id is None or repair_id == self.last_mark(table, "REPAIRED")
            else repair_id
        )

    def require_repaired(self, table: Table) -> None:
        if not self._is_repairing and self.unfinished_repair(table):
            raise TableNotReadyError(
                f"A withdrawal from {table} was interrupted; run it again"
            )

    def stream(self, table: Table, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
        """Read an append-only table as a stream."""
        self.settled_batch_ids(table)
        return (
            file_stream_reader(self.spark, max_files)
            .schema(table.ddl)
            .parquet(self.path(table))
        )

    def register(self, table: Table) -> None:
        """Register the table's current data as `<layer>.<name>` in the session catalog.

        This is idempotent and replaces any registration from another environment. No files are
        modified: only external tables are replaced, and a conflict with a managed table raises.
        """
        catalog = self.spark.catalog
        physical_table = table.versions
        name = f"{table}_versions" if table.versioned else str(table)
        location = self.path(physical_table).replace("\\", "\\\\").replace("'", "\\'")
        layout = "OPTIONS (recursiveFileLookup true)"
        if table.partition_by is not None:
            layout = f"PARTITIONED BY ({table.partition_by})"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.layer}")
        if catalog.tableExists(name) and catalog.getTable(name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({physical_table.ddl}) USING parquet {layout} LOCATION '{location}'"
        )
        if table.partition_by is not None:
            catalog.recoverPartitions(name)
        if table.versioned:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {table} AS SELECT {', '.join(table.columns)} "
                f"FROM (SELECT *, {table.age_sql} AS age FROM {name}) WHERE age = 1"
            )

    def _writer(self, table: Table, df: DataFrame, mode: str) -> DataFrameWriter:
        df = table.conform(df)
        if table.partition_by is None:
            writer = df.write
        else:
            # Rebalancing writes each small partition as one file and splits large ones across tasks.
            writer = df.hint("rebalance", table.partition_by).write
            writer = writer.partitionBy(table.partition_by)
        return (
            writer.format("parquet")
            .mode(mode)
            # Snappy cannot compress hex keys; Zstandard halves their size at its fastest level.
            .option("compression", "zstd")
            .option("parquet.compression.codec.zstd.level", 1)
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        )

"""Read-only input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart import tables
from starmart.sources.files import MAX_FILES_PER_BATCH, file_stream_reader

_BRONZE_FILE = "bronze_vendas.parquet"


@dataclass(frozen=True)
class Dataset:
    """Reader for ingested sales, pending ERP exports and model training history."""

    spark: SparkSession
    folder: str

    def bronze(self) -> DataFrame:
        return self.spark.read.schema(tables.BRONZE.ddl).parquet(
            f"{self.folder}/{_BRONZE_FILE}"
        )

    def bronze_as_stored(self) -> DataFrame:
        """Read bronze with the schema inferred from its files, for schema validation."""
        return self.spark.read.parquet(f"{self.folder}/{_BRONZE_FILE}")

    def bronze_stream(self, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
        # A streaming source must be a directory or a glob, but the table may be a single file.
        pattern = f"{self.folder}/{{{_BRONZE_FILE}}}"
        return (
            file_stream_reader(self.spark, max_files)
            .schema(tables.BRONZE.ddl)
            .parquet(pattern)
        )

    def erp_files(self) -> DataFrame:
        return self._read(tables.ERP_FILES)

    def erp_records(self) -> DataFrame:
        return self._read(tables.ERP_RECORDS)

    def training_runs(self) -> DataFrame:
        return self._read(tables.TRAINING_RUNS)

    def holdout_predictions(self) -> DataFrame:
        return self._read(tables.HOLDOUT_PREDICTIONS)

    def _read(self, table: tables.Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

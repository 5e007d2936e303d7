"""Materialize intermediate results to storage that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Without that setting a local session gets a temporary folder, and a cluster session fails:
    its executors would each see a different one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a reliable checkpoint of `df` so that plans can reuse it without recomputation."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet for compression, fast counts and column pruning."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize `df` as Parquet partitioned by `partition_col` to enable partition pruning."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.partitionBy(partition_col).parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Read and write ERP CSV exports in the landing directory."""

import codecs

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart.functions.csv_fields import CsvFormat
from starmart.operators.lookup import lookup_join
from starmart.operators.narrowing import with_keys
from starmart.sources.files import file_stream_reader
from starmart.sources.scratch import materialize
from starmart.tables import ERP_FILES

LINES_PER_PART = 1_000_000

# Python codec name -> Spark charset name, for encodings with a multi-byte newline.
_WIDE_ENCODINGS = {"utf-16": "UTF-16", "utf-16-le": "UTF-16LE", "utf-16-be": "UTF-16BE"}


def stream_lines(
    spark: SparkSession, landing_dir: str, max_files: int, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Stream the text lines of each new file, with the file path as `file_id`.

    Large files are split across tasks; the split with `split_start` 0 contains the header.
    """
    return _read_lines(file_stream_reader(spark, max_files), landing_dir, csv)


def read_exports(
    spark: SparkSession, landing_dir: str, csv: CsvFormat = CsvFormat()
) -> tuple[DataFrame, DataFrame]:
    """Return the landing files with their `header_text` and the records with their `line_no`.

    Line numbers are offset by the line counts of preceding splits, which avoids shuffling an
    entire file to one task.
    """
    lines = _read_lines(
        spark.read.option("recursiveFileLookup", True), landing_dir, csv
    ).select(
        "*",
        F.concat_ws("@", "file_id", "split_start").alias("split"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    splits = materialize(
        lines.groupBy("split", "file_id", "file_name", "arrived_at", "split_start")
        .agg(
            F.count("*").alias("lines"),
            F.max("line_id").alias("last_id"),
            F.min_by("record_text", "line_id").alias("header_text"),
        )
        .withColumn("shift", cumulative_lines - F.col("last_id"))
    )
    numbered_lines = lookup_join(
        lines, splits.select("split", "shift"), "split", "inner"
    ).select(
        "file_id", (F.col("line_id") + F.col("shift")).alias("line_no"), "record_text"
    )
    files = splits.filter("split_start = 0").select(*ERP_FILES.columns)
    return files, numbered_lines.filter("line_no > 1")


def file_id_from_path(path: Column | str) -> Column:
    """Extract the source export's `file_id` from a path written by `write_landing_files`."""
    return F.regexp_extract(path, r"/export=(-?\d+)_-?\d+/[^/]+$", 1).try_cast("bigint")


def write_landing_files(
    files: DataFrame,
    records: DataFrame,
    landing_dir: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write exports stored as tables to the landing directory, keeping any existing files.

    An export longer than `lines_per_part` is split into several files with the same header, so
    that a large export is written in parallel. Records with no match in `files` are dropped.
    """
    records = records.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    parts = (
        files.select("file_id", "header_text")
        .join(records.select("file_id", "part").distinct(), "file_id", "left")
        .fillna({"part": 0})
    )
    headers = parts.withColumnRenamed("header_text", "record_text")
    matched_records = with_keys(
        records.filter("part IS NOT NULL"), files.select("file_id")
    )
    lines = matched_records.unionByName(headers, allowMissingColumns=True)
    # Set the count explicitly, or Spark would coalesce many small files into one serial write task.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.withColumn("export", F.concat_ws("_", "file_id", "part"))
        .repartition(num_partitions, "export")
        .sortWithinPartitions("export", F.asc_nulls_first("line_no"))
        .select("export", "record_text")
        .write.mode("append")
        .partitionBy("export")
        .text(landing_dir)
    )


def _read_lines(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, csv: CsvFormat
) -> DataFrame:
    encoding = codecs.lookup(csv.encoding).name
    is_wide = encoding in _WIDE_ENCODINGS
    raw_df = reader.text(landing_dir, wholetext=is_wide, pathGlobFilter=csv.pattern)
    text = F.col("value")
    if is_wide:
        file_text = F.decode(text.cast("binary"), _WIDE_ENCODINGS[encoding])
        text = F.explode(F.split(file_text, r"\r\n?|\n"))
    elif encoding in ("utf-8", "utf-8-sig"):
        text = F.make_valid_utf8(text)
    else:
        text = _decode_single_byte(text.cast("binary"), encoding)
    return raw_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        text.alias("record_text"),
    )


def _decode_single_byte(content: Column, encoding: str) -> Column:
    """Decode as Latin-1, Spark's only 8-bit single-byte charset, then remap bytes 128-255."""
    high_bytes = bytes(range(128, 256))
    decoder = codecs.getincrementaldecoder(encoding)
    characters = "".join(
        decoder("replace").decode(bytes([byte])) for byte in high_bytes
    )
    if len(characters) != len(high_bytes) or "a\n".encode(encoding) != b"a\n":
        raise ValueError(f"Exports in {encoding} cannot be read")
    return F.translate(
        F.decode(content, "ISO-8859-1"), high_bytes.decode("latin-1"), characters
    )

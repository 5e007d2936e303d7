"""Audits for issues that ingestion ignores: header drift, ragged records and unparseable values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_fields import CsvFormat, field_at, parse_field
from starmart.operators.lookup import lookup_join
from starmart.plans import bronze
from starmart.sources.scratch import materialize
from starmart.tables import BRONZE


def file_audit(
    files: DataFrame, lines: DataFrame, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Report each file's record count, ragged records, noise column values and header drift."""
    field_count = F.size("fields")
    header_width = F.col("header_width")
    counts = (
        bronze.records_from_tables(files, lines, csv)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(field_count < header_width).alias("short_records"),
            F.count_if(field_count > header_width).alias("long_records"),
            F.count(field_at(F.col("fields"), F.col("noise_position"))).alias(
                "noise_values"
            ),
        )
    )
    audited = files.join(counts, "file_id", "left")
    return audited.select(*counts.columns, *bronze.unmatched_headers(csv)).fillna(0)


def rescued_values(
    files: DataFrame, lines: DataFrame, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Return the raw text, file and line of every date or number that bronze parsed as null."""
    dtypes = {
        name: dtype
        for name, dtype in BRONZE.columns.items()
        if dtype in ("date", "double")
    }
    id_cols = ["file_id", "line_no"]
    raw_df = bronze.records_from_tables(files, lines, csv).select(
        *id_cols, *(bronze.field_text(name).alias(name) for name in dtypes)
    )
    unparseable = [
        F.struct(
            F.lit(name).alias("column_name"),
            _rescue_unparseable(F.col(name), dtype, csv).alias("raw_value"),
        )
        for name, dtype in dtypes.items()
    ]
    # Unlike `unpivot`, `inline` prevents predicate pushdown, which would split each line again.
    return raw_df.select(*id_cols, F.inline(F.array(*unparseable))).filter(
        "raw_value IS NOT NULL"
    )


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file under a new name and would double-count sales.

    Two files are duplicates if they have the same header and non-blank lines, in any order.
    They are compared by sums of line hashes to avoid shuffling or collecting file contents.
    """
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "record_text").cast("decimal(20,0)"))
        for seed in (1, 2)
    )
    checksums = (
        bronze.drop_blank_lines(lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            F.concat_ws(",", *hash_sums).alias("sums"),
        )
    )
    fingerprint = F.md5(F.concat_ws(",", "record_count", "sums", "header_text"))
    fingerprints = materialize(
        files.join(checksums, "file_id").withColumn("fingerprint", fingerprint)
    )
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min(F.struct("arrived_at", "file_id"))["file_id"].alias("original_file_id")
    )
    return (
        lookup_join(fingerprints, originals, "fingerprint")
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "file_name", "original_file_id", "record_count")
    )


def _rescue_unparseable(text: Column, data_type: str, csv: CsvFormat) -> Column:
    return F.when(parse_field(text, data_type, csv.date_format).isNull(), text)

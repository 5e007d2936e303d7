"""Parse ERP export lines into typed bronze rows. Only blank lines are dropped.

A *record* is a line joined to its file's header layout: `fields` holds the raw values, and
`positions` holds each bronze column's 1-based index in `fields`, or 0 if its header is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_fields import (
    CsvFormat,
    field_at,
    parse_field,
    split_fields,
    unquote,
)
from starmart.operators.lookup import lookup_join
from starmart.tables import BRONZE

# Maps each bronze column to its header in the ERP export.
ERP_HEADERS = {
    "data_venda": "Data da Venda",
    "produto": "Produto",
    "categoria": "Categoria",
    "preco_unitario": "PrecoUnitario",
    "custo_unitario": "Custo Unitário",
    "marca": "Marca",
    "quantidade": "Qtd. Vendida",
    "cliente": "Nome Cliente",
    "localidade": "Localidade",
}

# An unnamed, normally empty column that the export tool adds.
UNNAMED_HEADER = "Unnamed: 9"

BYTE_ORDER_MARK = "\ufeff"


def header_names(csv_format: CsvFormat = CsvFormat()) -> Column:
    """Parse `header_text` into an array of column names, stripping any leading byte-order mark."""
    header = F.ltrim("header_text", F.lit(BYTE_ORDER_MARK))
    return F.transform(split_fields(header, csv_format.delimiter), unquote)


def unmatched_headers(csv_format: CsvFormat = CsvFormat()) -> list[Column]:
    """Return sorted, comma-separated `missing_headers` and `extra_headers` for `header_text`."""
    expected = list(ERP_HEADERS.values())
    actual = header_names(csv_format)
    unmatched = {
        "missing_headers": F.array_except(F.lit(expected), actual),
        "extra_headers": F.array_except(actual, F.lit([*expected, UNNAMED_HEADER])),
    }
    return [
        F.array_join(F.array_sort(headers), ",").alias(name)
        for name, headers in unmatched.items()
    ]


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return lines.filter(F.trim("record_text") != "")


def records_from_tables(
    files: DataFrame, lines: DataFrame, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Parse records from exports stored as tables, ignoring lines with no match in `files`."""
    layouts = _resolve_header_layouts(
        files.select("file_id", "header_text"), csv_format
    )
    return _split_records(lookup_join(lines, layouts, "file_id", "inner"), csv_format)


def extract_batch_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file in a micro-batch from `sources.landing.stream_lines`."""
    return (
        _with_line_ids(lines)
        .filter("split_start = 0")
        .groupBy("file_id")
        .agg(
            F.min("line_id").alias("header_line_id"),
            F.min_by("record_text", "line_id").alias("header_text"),
        )
    )


def records_from_batch(
    lines: DataFrame, headers: DataFrame, csv_format: CsvFormat
) -> DataFrame:
    """Parse records from a micro-batch using the headers from `extract_batch_headers`."""
    # Safe to broadcast: a path and a dozen numbers per file, and the stream caps files per batch.
    joined = _with_line_ids(lines).join(
        F.broadcast(_resolve_header_layouts(headers, csv_format)), "file_id"
    )
    return _split_records(
        joined.filter(F.col("line_id") != F.col("header_line_id")), csv_format
    )


def field_text(column: str) -> Column:
    """Return a record's text for a bronze column, or null if it is empty or missing."""
    return field_at(F.col("fields"), F.col("positions")[column])


def to_bronze(
    records: DataFrame, csv_format: CsvFormat = CsvFormat(), *passthrough_cols: str
) -> DataFrame:
    """Cast records to bronze types and add an ingestion timestamp. Malformed values become null."""
    raw_df = records.select(
        *(field_text(column).alias(column) for column in ERP_HEADERS), *passthrough_cols
    )
    return raw_df.select(
        *(
            parse_field(F.col(c), BRONZE.columns[c], csv_format.date_format).alias(c)
            for c in ERP_HEADERS
        ),
        F.current_timestamp().alias("ingested_timestamp"),
        *passthrough_cols,
    )


def _with_line_ids(lines: DataFrame) -> DataFrame:
    """Add line IDs. Fixed splits of immutable files keep them stable across scans and retries."""
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def _resolve_header_layouts(headers: DataFrame, csv_format: CsvFormat) -> DataFrame:
    positions = [
        F.array_position("names", header).cast("int").alias(column)
        for column, header in ERP_HEADERS.items()
    ]
    layout = {
        "positions": F.struct(*positions),
        "noise_position": F.array_position("names", UNNAMED_HEADER).cast("int"),
        "header_width": F.size("names"),
    }
    parsed_headers = headers.withColumn("names", header_names(csv_format))
    return parsed_headers.withColumns(layout).drop("names", "header_text")


def _split_records(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    return drop_blank_lines(lines).withColumn(
        "fields", split_fields(F.col("record_text"), csv_format.delimiter)
    )

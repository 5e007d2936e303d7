"""Tests for ingesting ERP exports from the landing directory into bronze."""

import csv
import itertools
import os
import shutil
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.functions.csv_fields import CsvFormat, split_fields, unquote
from starmart.jobs import intake
from starmart.plans import bronze
from starmart.sources.dataset import Dataset
from starmart.sources.landing import write_landing_files
from starmart.sources.warehouse import TableNotReadyError
from starmart.streaming.ingest import import_history, ingest
from starmart.streaming.runner import UntrackedRowsError
from starmart.tables import BRONZE, RESCUED_VALUES
from tests.compare import assert_rows_equal
from tests.failures import stopped_at
from tests.samples import (
    HEADER,
    to_csv_line,
    write_export,
    create_df,
    make_csv_record,
    make_sale,
)


def products(warehouse):
    return Counter(row.produto for row in warehouse.read(BRONZE).collect())


def test_split_fields_matches_csv_module(spark):
    values = ["", "a", " a ", ",", '"', '","', 'a"b', "\\", "\u2028", '"' * 20_000]
    lines = [to_csv_line(list(row)) for row in itertools.product(values, repeat=3)] + [
        '"",,"a"'
    ]
    fields = F.transform(split_fields(F.col("line")), unquote)
    parsed_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).select("line", fields)
    for line, actual in parsed_df.collect():
        assert actual == next(csv.reader([line]))


def test_columns_are_mapped_by_header_per_file(warehouse, landing):
    reordered_header = "Qtd. Vendida,Canal,Produto,Data da Venda"
    write_export(landing, "a.csv", ["2,loja, A ,2024-01-07"], reordered_header)
    write_export(
        landing, "b.csv", ['"B, 19""",3,surplus', "C"], '"Produto",Qtd. Vendida'
    )
    (landing / "c d.csv").write_bytes("\ufeffProduto,Marca\r\nD,\r\n\r\n".encode())
    write_export(landing, "no_records.csv", [])
    (landing / "empty.csv").touch()
    ingest(warehouse, str(landing))

    bronze_df = warehouse.read(BRONZE).select(
        "produto", "quantidade", "data_venda", "marca"
    )
    assert sorted(bronze_df.collect()) == [
        (" A ", 2.0, date(2024, 1, 7), None),
        ('B, 19"', 3.0, None, None),
        ("C", None, None, None),
        ("D", None, None, None),
    ]


def test_malformed_values_become_null_without_dropping_rows(warehouse, landing):
    # Synthetic test values, intentionally malformed.
    bad_dates = ["07/01/2024", "2024-02-30", "2024", "0000-01-01", "sem data"]
    bad_numbers = ["1,5", "$ 2", "5d", "NaN", "0x1p3"]
    records = [
        make_csv_record(data_venda=d, preco_unitario=n)
        for d, n in zip(bad_dates, bad_numbers)
    ]
    write_export(landing, "a.csv", records)
    ingest(warehouse, str(landing))
    bronze_df = warehouse.read(BRONZE).select(
        "data_venda", "preco_unitario", "custo_unitario"
    )
    assert bronze_df.collect() == [(None, None, 6.0)] * 5


def test_header_applies_across_file_splits(warehouse, landing, settings):
    names = [f"P{i}" for i in range(3000)]
    write_export(landing, "large.csv", [f"x,{name}" for name in names], "Marca,Produto")
    write_export(landing, "small.csv", [make_csv_record(), HEADER])
    with settings({"spark.sql.files.maxPartitionBytes": 2000}):
        ingest(warehouse, str(landing))
    assert products(warehouse) == Counter([*names, "Mouse", "Produto"])


def test_each_file_is_ingested_exactly_once(warehouse, landing):
    ingest(warehouse, str(landing))
    assert products(warehouse) == {}

    write_export(landing, "a.csv", [make_csv_record(produto="A")] * 2)
    ingest(warehouse, str(landing))
    initial_rows = warehouse.read(BRONZE).collect()
    ingest(warehouse, str(landing))
    assert warehouse.read(BRONZE).collect() == initial_rows

    write_export(landing, "a_again.csv", [make_csv_record(produto="A")] * 2)
    write_export(landing, "years_old.csv", [make_csv_record(produto="B")])
    os.utime(landing / "years_old.csv", (10**9, 10**9))
    ingest(warehouse, str(landing), max_files=1)
    assert products(warehouse) == {"A": 4, "B": 1}


@pytest.mark.parametrize("after", [False, True])
def test_restart_does_not_lose_or_duplicate_rows(warehouse, landing, after):
    for name in "ABC":
        write_export(landing, f"{name}.csv", [make_csv_record(produto=name)])
    with stopped_at("append_batch", BRONZE, after=after, skip=1):
        ingest(warehouse, str(landing), max_files=1)
    write_export(landing, "D.csv", [make_csv_record(produto="D")])
    ingest(warehouse, str(landing))
    assert products(warehouse) == Counter("ABCD")


def test_uncommitted_batch_blocks_streaming_reads_until_rewritten(warehouse, landing):
    write_export(landing, "a.csv", [make_csv_record()])
    with stopped_at("append_batch", BRONZE, after=True):
        ingest(warehouse, str(landing))
    os.remove(warehouse.path(BRONZE, "batch_0", "_SUCCESS"))

    with pytest.raises(TableNotReadyError):
        warehouse.stream(BRONZE)
    ingest(warehouse, str(landing))
    assert products(warehouse) == {"Mouse": 1}
    assert warehouse.stream(BRONZE).isStreaming


def test_ingest_raises_on_missing_checkpoint(warehouse, landing):
    write_export(landing, "a.csv", [make_csv_record()])
    ingest(warehouse, str(landing))
    shutil.rmtree(warehouse.path(BRONZE, "_checkpoint"))
    with pytest.raises(UntrackedRowsError):
        ingest(warehouse, str(landing))


def test_history_import_is_idempotent(spark, warehouse, landing):
    write_export(landing, "a.csv", [make_csv_record(produto="New")])
    for _ in range(2):
        import_history(warehouse, create_df(spark, BRONZE, [make_sale(produto="Old")]))
        ingest(warehouse, str(landing))
    assert products(warehouse) == {"Old": 1, "New": 1}


def test_ingested_multipart_exports_match_source_tables(
    spark, warehouse, landing, odd_data
):
    dataset = Dataset(spark, odd_data)
    write_landing_files(
        dataset.erp_files(), dataset.erp_records(), str(landing), lines_per_part=40
    )
    assert max(path.read_bytes().count(b"\n") for path in landing.rglob("part-*")) == 41

    ingest(warehouse, str(landing))
    expected_df = bronze.to_bronze(
        bronze.records_from_tables(dataset.erp_files(), dataset.erp_records())
    )
    timestamp_col = "ingested_timestamp"
    assert_rows_equal(
        warehouse.read(BRONZE).drop(timestamp_col), expected_df.drop(timestamp_col)
    )


def test_temp_file_is_ignored_until_renamed(warehouse, landing):
    write_export(landing, "a.csv.tmp", [make_csv_record()])
    assert intake.audit_and_ingest(warehouse, str(landing)).collect() == []
    (landing / "a.csv.tmp").rename(landing / "a.csv")
    ingest(warehouse, str(landing))
    assert products(warehouse) == {"Mouse": 1}


def test_header_mismatches_are_logged_with_file_name(warehouse, landing, caplog):
    (landing / "latin.csv").write_bytes(
        f"{HEADER}\n{make_csv_record()}".encode("latin-1")
    )
    write_export(landing, "right.csv", [make_csv_record()])
    ingest(warehouse, str(landing))
    assert "latin.csv lacks the headers: Custo Unitário" in caplog.text
    assert "latin.csv has unknown headers: Custo Unit" in caplog.text
    assert "right.csv" not in caplog.text


@pytest.mark.parametrize(
    ("encoding", "delimiter"), [("cp1252", ";"), ("utf-16", "\t"), ("utf-8-sig", "|")]
)
def test_custom_csv_format_is_audited_and_ingested(
    warehouse, landing, encoding, delimiter
):
    name = f"Café{delimiter} 5 €"
    rows = [
        HEADER.split(","),
        [
            "07/01/2024",
            name,
            "Casa",
            10,
            6,
            "Acme",
            2,
            "Silva, Ana",
            "Peru - Sul",
            "nota",
        ],
        ["2024-01-07", name, "Casa", 10, 6, "Acme", 2],
    ]
    with (landing / "a.dat").open("w", encoding=encoding, newline="") as file:
        csv.writer(file, delimiter=delimiter).writerows(rows)

    csv_format = CsvFormat("*.dat", encoding, delimiter, "dd/MM/yyyy")
    (report,) = intake.audit_and_ingest(warehouse, str(landing), csv_format).collect()
    assert report.source_file.endswith("/a.dat") and report[1:] == (
        "",
        "",
        1,
        1,
        1,
        2,
        1,
        20,
    )
    assert products(warehouse) == {name: 2}


def test_audit_numbers_lines_across_splits_without_ingesting(
    warehouse, landing, settings
):
    # Synthetic test values, intentionally malformed.
    records = ["", *(f"{n} un" if n % 700 == 0 else "1" for n in range(3, 3000))]
    write_export(landing, "large.csv", records, "Qtd. Vendida")
    with settings({"spark.sql.files.maxPartitionBytes": 1000}):
        intake.audit_folder(warehouse, str(landing))
    rescued_df = warehouse.read(RESCUED_VALUES).select("line_no", "raw_value")
    assert sorted(rescued_df.collect()) == [
        (n, f"{n} un") for n in range(700, 3000, 700)
    ]
    assert not warehouse.exists(BRONZE)

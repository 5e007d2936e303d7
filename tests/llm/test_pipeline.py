"""End-to-end corpus pipeline tests with one case per stage. The secret token is synthetic."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm.queries import load_training_encoder
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_ROWS, generate_text

BENCHMARK_ITEM = generate_text("item", 30)
SECRET_TEXT_TEMPLATE = generate_text("secret", 30) + ' token = "{}"'


def write_tables(data_dir, rows):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
        | {"n_chars": pa.int64()}
        | dict.fromkeys(CLASHING_COLUMNS, pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["north", "south"] * 20)
    ]
    dirty_rows = [
        (100, generate_text(0, 61), "north"),
        (101, f"{generate_text('leak', 40)} {BENCHMARK_ITEM}", "north"),
        (
            102,
            SECRET_TEXT_TEMPLATE.format("3f9a1c7e5b2d8046af13c9e7b5d20864fa31c97e"),
            None,
        ),
    ]
    data_dir = write_tables(tmp_path, clean_rows + dirty_rows + EDGE_CASE_ROWS)
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    first_pieces = [row for row in pieces if row.piece == 0]
    expected_doc_ids = [*range(40), 102, 905, 906, 907, 908, 909, None, -(2**63)]
    assert sorted((row.doc_id for row in first_pieces), key=str) == sorted(
        expected_doc_ids, key=str
    )
    redacted_ids = (
        load_training_encoder()
        .encode(SECRET_TEXT_TEMPLATE.format("[SECRET]"))
        .astype("<u4")
    )
    assert [row.ids_crc32 for row in first_pieces if row.doc_id == 102] == [
        zlib.crc32(redacted_ids)
    ]
    assert max(row.offset + row.length for row in pieces) == 1024


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tmp_path, name, stage):
    data_dir = write_tables(tmp_path, [])
    empty_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, empty_df, data_dir)
    assert result_df.collect() == [] and (
        name == "packing" or result_df.dtypes == empty_df.dtypes
    )

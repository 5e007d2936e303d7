"""Small test datasets and builders. All names, locations and corrupted values are synthetic."""

import csv
import hashlib
import io
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart import tables
from starmart.plans.bronze import ERP_HEADERS
from starmart.plans.silver import to_silver
from starmart.plans.star import sale_lines

HEADER = ",".join([*ERP_HEADERS.values(), "Unnamed: 9"])

# Seven valid records, then five that the silver layer drops. Expected results were computed by hand.
EDGE_CASE_RECORDS = [
    '2024-01-07,Mouse,Acessórios,10,6,Acme,3,"Silva, Ana",Brasil - América do Sul,',
    '2024-01-07,Mouse,Acessórios,10,6,Acme,3,"Silva, Ana",Brasil - América do Sul,',
    '2024-03-15," Mouse ",Acessórios,10,6,Acme,2.7,"Silva, Ana",Brasil - América do Sul,',
    '2024-03-15,Teclado,Acessórios,0,5,Acme,1,"Costa,Rui",Portugal - Europa,',
    "2025-01-10,Monitor,Vídeo,100,120,Orion,1,Avulso,Portugal - Europa,",
    '2025-01-10,Monitor,Vídeo,100,60,Orion,2,"Costa, Rui, Jr",Portugal,',
    '2025-01-10,Cabo,Acessórios,1,20,Acme,1,"Silva, Ana",Brasil - América do Sul,',
    '2025-01-10,Mouse,Acessórios,10,6,Acme,0.5,"Silva, Ana",Brasil - América do Sul,',
    ',Mouse,Acessórios,10,6,Acme,1,"Silva, Ana",Brasil - América do Sul,',
    '2025-01-10,Mouse,Acessórios,10,6,,1,"Silva, Ana",Brasil - América do Sul,',
    '2025-01-10,Mouse,Acessórios,-1,6,Acme,1,"Silva, Ana",Brasil - América do Sul,',
    '2025-01-10,Mouse,Acessórios,10,,Acme,1,"Silva, Ana",Brasil - América do Sul,',
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_sale(**overrides: object) -> dict[str, object]:
    """Build a bronze row from valid defaults and the given overrides."""
    return {
        "data_venda": date(2024, 1, 7),
        "produto": "Mouse",
        "categoria": "Acessórios",
        "preco_unitario": 10.0,
        "custo_unitario": 6.0,
        "marca": "Acme",
        "quantidade": 1.0,
        "cliente": "Silva, Ana",
        "localidade": "Brasil - América do Sul",
        "ingested_timestamp": utc(2024, 1, 8, 2),
        **overrides,
    }


def create_arrow_table(table: tables.Table, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(spark: SparkSession, table: tables.Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def create_sale_lines_df(spark: SparkSession, sales: list[dict]) -> DataFrame:
    return sale_lines(to_silver(create_df(spark, tables.BRONZE, sales)))


def to_csv_line(values: list[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_csv_record(**overrides: object) -> str:
    """Format a `make_sale` row as a CSV record matching `HEADER`."""
    row = make_sale(**overrides)
    return to_csv_line([*(row[column] for column in ERP_HEADERS), None])


def write_export(
    landing_dir: Path, file_name: str, records: list[str], header: str = HEADER
) -> None:
    (landing_dir / file_name).write_text(
        "\n".join([header, *records]) + "\n", encoding="utf-8"
    )


def write_dataset(data_dir: Path, **rows_by_table: list[dict]) -> None:
    """Write the five input tables as Parquet. Tables with no rows supplied are written empty."""
    input_tables = {
        "bronze_vendas": tables.BRONZE,
        "erp_files": tables.ERP_FILES,
        "erp_records": tables.ERP_RECORDS,
        "training_runs": tables.TRAINING_RUNS,
        "holdout_predictions": tables.HOLDOUT_PREDICTIONS,
    }
    for name, table in input_tables.items():
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )


_DIRTY_TEXTS = [
    None,
    "",
    "  ",
    " Mouse ",
    "MOUSE",
    "\tMouse",
    "Mouse\u00a0",
    "Café",
    "Cafe\u0301",
]
_DIRTY_TEXTS += [
    '19" tela',
    "a,b",
    "barra\\",
    "日本語",
    "\U0001f600",
    "\uff5e",
    "x" * 3000,
]
_DIRTY_AMOUNTS = [
    None,
    0.0,
    -0.0,
    -0.004,
    -0.005,
    0.005,
    0.01,
    1.005,
    2.675,
    -3.0,
    99999999.99,
]
_DIRTY_AMOUNTS += [99999999.995, 2e12, math.nan, math.inf, -math.inf]
_DIRTY_VALUES = {
    "data_venda": [None, date(2024, 2, 29), date(2022, 12, 31)],
    "produto": _DIRTY_TEXTS,
    "categoria": _DIRTY_TEXTS,
    "marca": _DIRTY_TEXTS,
    "preco_unitario": _DIRTY_AMOUNTS,
    "custo_unitario": _DIRTY_AMOUNTS,
    "quantidade": [
        None,
        0.0,
        0.5,
        -2.0,
        2.7,
        2147483647.5,
        2147483648.0,
        math.nan,
        math.inf,
    ],
    "cliente": [
        None,
        "",
        ",",
        " , ",
        "Avulso",
        "Silva,Ana",
        "Silva, Ana, Jr",
        "SILVA,ANA",
        "李,明",
    ],
    "localidade": [
        None,
        "",
        "Peru",
        "Peru-Sul",
        "Peru – Sul",
        " - ",
        "A - - B",
        " Irã  - Sul - X",
    ],
}


def generate_dirty_sales(
    count: int, start_date: date, num_days: int, seed: int
) -> list[dict]:
    """Generate random sales with dirty values, duplicates and skew (one customer has about a third)."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        sale_date = start_date + timedelta(rng.randrange(num_days))
        ingested_at = utc(sale_date.year, sale_date.month, sale_date.day) + timedelta(
            days=rng.choice([1, 1, 1, 1, 0, 2, -3, 40, 400]),
            hours=rng.choice([0, 2, 23]),
        )
        row = make_sale(
            data_venda=sale_date,
            produto=f"Produto {int(rng.paretovariate(0.8)) % 40}",
            categoria=rng.choice(["Áudio", "Casa", "Jardim"]),
            marca=rng.choice(["Acme", "Orion"]),
            preco_unitario=rng.choice([10.0, 25.5, 99.99]),
            custo_unitario=rng.choice([6.0, 12.3456, 30.0]),
            quantidade=float(rng.randint(1, 3)),
            cliente=(
                "Final, Consumidor"
                if rng.random() < 1 / 3
                else f"N{rng.randrange(300)}, P"
            ),
            localidade=rng.choice(
                ["Peru - Sul", "Peru - Norte", "Chade - Leste", "Irã - Leste"]
            ),
            ingested_timestamp=ingested_at,
        )
        row |= {
            column: rng.choice(values)
            for column, values in _DIRTY_VALUES.items()
            if rng.random() < 0.06
        }
        rows += [row] * rng.choice([1] * 18 + [2, 3])
    reingested_rows = [
        row | {"ingested_timestamp": utc(2025, 6, 1)} for row in rows[:20]
    ]
    return [*rows, *reingested_rows, {"ingested_timestamp": utc(1969, 12, 31, 23, 59)}]


def write_dirty_dataset(data_dir: Path) -> None:
    """Write all five input tables with nulls, ties, duplicates and malformed values."""
    sales = generate_dirty_sales(1500, date(2023, 5, 1), 500, seed=1)
    # The first month has no revenue, and the latest sale has no customer.
    sales += [
        make_sale(data_venda=date(2022, 10, 3), preco_unitario=0.0),
        make_sale(data_venda=date(2024, 10, 20), cliente=None),
    ]
    # Two locations collide on the same surrogate key.
    sales += [
        make_sale(localidade="A|B - C"),
        make_sale(localidade="A - B|C", quantidade=2.0),
    ]
    files, records = _generate_dirty_exports()
    runs, predictions = _generate_dirty_training_log()
    write_dataset(
        data_dir,
        bronze_vendas=sales,
        erp_files=files,
        erp_records=records,
        training_runs=runs,
        holdout_predictions=predictions,
    )


def _generate_dirty_exports() -> tuple[list[dict], list[dict]]:
    headers = HEADER.split(",")
    layouts = [
        headers,
        headers[::-1],
        ["Canal", "Ó, B", *headers],
        headers[:8],
        ["produto"],
        headers,
    ]
    column_by_header = {header: column for column, header in ERP_HEADERS.items()}
    malformed_lines = [
        "",
        "   ",
        "\t",
        ",,,,,,,,,",
        "2024-10-01,Cortado",
        HEADER,
        '31/01/2024,X,Y,"1,5",n/d,Z,5d,"",""',
        "2024-02-30,X,Y,$ 2,NaN,Z,1 un,Silva, Ana,Peru - Sul,nota",
        make_csv_record(produto="A|B", categoria="C"),
        make_csv_record(produto="A", categoria="B|C"),
    ]
    files, records = [], [
        {"file_id": 99, "line_no": 2, "record_text": make_csv_record()}
    ]
    for file_id, layout in enumerate(layouts):
        files.append(
            {
                "file_id": file_id,
                "file_name": f"vendas_{file_id}.csv",
                "arrived_at": utc(2025, 1, 9 - file_id),
                "header_text": "\ufeff" * (file_id == 0) + to_csv_line(layout),
            }
        )
        if file_id == len(layouts) - 1:
            continue
        rows = generate_dirty_sales(60, date(2024, 8, 20), 55, seed=10 + file_id)
        rows += [
            row | {"cliente": f"Novo{i % 9}, P"} for i, row in enumerate(rows[:30])
        ]
        csv_lines = [
            to_csv_line([row.get(column_by_header.get(header)) for header in layout])
            for row in rows
        ]
        records += [
            {"file_id": file_id, "line_no": line_no, "record_text": text}
            for line_no, text in enumerate(malformed_lines + csv_lines, start=2)
        ]
    files.append(
        files[1]
        | {"file_id": 50, "file_name": "copy.csv", "arrived_at": utc(2025, 2, 1)}
    )
    return files, records + [
        row | {"file_id": 50} for row in records if row["file_id"] == 1
    ]


def _generate_dirty_training_log() -> tuple[list[dict], list[dict]]:
    rng = random.Random(2)
    runs = [
        dict(zip(tables.TRAINING_RUNS.columns, run))
        for run in [
            (7, "a", utc(2023, 11, 6, 23, 59), "FINISHED", 15),
            (3, None, utc(2024, 3, 4), "FAILED", None),
            (5, "a", utc(2024, 8, 22, 0, 1), "FINISHED", None),
            (2, "b", utc(2024, 8, 23), "FINISHED", 11),
            (9, "b", utc(2024, 8, 23), "FINISHED", 11),
            (4, "c", utc(2024, 9, 1), "finished", 15),
            (6, "no predictions", utc(2024, 9, 2), "FINISHED", 15),
        ]
    ]
    customer_keys = [md5(f"P N{i}") for i in range(40)] + [
        md5("Consumidor Final"),
        "0" * 32,
        None,
    ]
    predictions = []
    for run_id in (7, 3, 5, 2, 9, 4, 404):
        for customer_key in customer_keys[: 4 if run_id == 7 else None]:
            label = 1 if run_id == 2 else rng.randint(0, 1)
            tied_score = rng.choice([0.0, 0.07, 0.1, 0.29, 0.3, 0.5, 0.57, 0.99, 1.0])
            scores = {
                "gbt": tied_score,
                "random_forest": tied_score,
                "adhoc": tied_score,
            }
            for model, score in (
                scores | {"logistic_regression": rng.random()}
            ).items():
                row = (run_id, model, customer_key, label, float(score > 0.5), score)
                num_copies = rng.choice([1, 1, 1, 2])
                predictions += [
                    dict(zip(tables.HOLDOUT_PREDICTIONS.columns, row))
                ] * num_copies
    return runs, predictions

"""Compare silver validation rules and arithmetic with a Python reference on boundary values."""

import itertools
import math
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import dates, money
from starmart.plans import quality, silver
from starmart.tables import BRONZE, SILVER, SchemaMismatchError
from tests.samples import create_df, make_sale, utc


def get_boundary_values(*values):
    return [
        math.nextafter(v, target) for v in values for target in (-math.inf, v, math.inf)
    ]


INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
PRICES = get_boundary_values(-0.005, 0.005, 1.005, 99999999.995) + [
    -0.0,
    2.675,
    49999999.9975,
    *INVALID_NUMBERS,
]
COSTS = get_boundary_values(-0.005, 99999999.995) + [0.0, 0.01, None, math.nan]
QUANTITIES = get_boundary_values(1.0, 2.0**31, -(2.0**31) - 1) + [
    0.0,
    2.0,
    2.7,
    *INVALID_NUMBERS,
]


def round_to_cents(value):
    if value is None or not math.isfinite(value):
        return None
    rounded = Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else None


def reference_clean_row(price, cost, quantity):
    """Return (cleaned values, None) for a valid row, or (None, rejection reasons) otherwise."""
    if quantity is None:
        return None, "required_missing"
    units = int(quantity) if math.isfinite(quantity) else None
    units = units if units is not None and -(2**31) <= units < 2**31 else None
    unit_price = round_to_cents(price)
    unit_cost = round_to_cents(cost)
    checks = {
        "custo_valido": unit_cost is not None and unit_cost >= 0,
        "preco_valido": unit_price is not None and unit_price >= 0,
        "quantidade_positiva": units is not None and units > 0,
        "valid_quantidade": units is not None,
    }
    if not all(checks.values()):
        return None, ",".join(name for name, passed in checks.items() if not passed)
    revenue = round_to_cents(price * quantity)
    profit = round_to_cents(price * quantity - cost * quantity)
    if revenue is None or profit is None:
        return None, "amounts_fit"
    return (units, unit_price, unit_cost, revenue, profit), None


@pytest.mark.parametrize("ansi", [True, False])
def test_silver_rules_match_reference_on_boundary_values(
    spark, settings, tmp_path, ansi
):
    cases = dict(enumerate(itertools.product(PRICES, COSTS, QUANTITIES)))
    rows = [
        make_sale(
            produto=str(case_id),
            preco_unitario=price,
            custo_unitario=cost,
            quantidade=quantity,
        )
        for case_id, (price, cost, quantity) in cases.items()
    ]
    create_df(spark, BRONZE, rows).write.parquet(str(tmp_path / "bronze"))
    with settings({"spark.sql.ansi.enabled": ansi}):
        bronze_df = spark.read.parquet(str(tmp_path / "bronze"))
        valid = [
            (int(r.produto), (r[4:9], None))
            for r in silver.to_silver(bronze_df).collect()
        ]
        rejected_rows = silver.rejected_rows(bronze_df).collect()
        rejected = [(int(r.produto), (None, r.reasons)) for r in rejected_rows]

    assert len(valid) + len(rejected) == len(cases)
    assert dict(valid + rejected) == {
        case_id: reference_clean_row(*case) for case_id, case in cases.items()
    }
    assert Counter(reasons for _, (_, reasons) in rejected)["amounts_fit"] > 0


def test_name_and_location_parsing_matches_str_split(spark):
    texts = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product("é -,", repeat=n)
    ]
    bronze_df = create_df(
        spark,
        BRONZE,
        [make_sale(marca=f"<{t}>", cliente=t, localidade=t) for t in texts],
    )
    rows = silver.to_silver(bronze_df).collect()

    assert len(rows) == len(texts)
    for row in rows:
        name_parts = row.marca[1:-1].split(",")
        location_parts = row.marca[1:-1].split(" - ")
        assert row.nome_completo == (
            f"{name_parts[1]} {name_parts[0]}" if len(name_parts) > 1 else None
        )
        assert [row.pais, row.continente] == [*location_parts, None][:2]


def test_only_spaces_are_trimmed_and_empty_strings_are_valid(spark):
    bronze_df = create_df(
        spark, BRONZE, [make_sale(produto=" \tA\u00a0 ", categoria="   ", marca="")]
    )
    silver_df = SILVER.conform(silver.to_silver(bronze_df))
    assert silver_df.select("produto", "categoria", "marca").collect() == [
        ("\tA\u00a0", "", "")
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("marca"),
        lambda df: df.withColumn("canal", F.lit("web")),
        lambda df: df.withColumn("quantidade", F.lit(1)),
    ],
    ids=["missing", "surplus", "retyped"],
)
def test_column_profile_raises_on_schema_mismatch(spark, change):
    with pytest.raises(SchemaMismatchError):
        quality.column_profile(change(create_df(spark, BRONZE, [make_sale()])))


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("1.00", "32.00", "3.13"),
        ("-1.00", "32.00", "-3.13"),
        ("8334499999.99", "10000000000.00", "83.34"),
        ("1.00", "0.00", None),
    ],
)
def test_percent_rounds_once_half_away_from_zero(spark, part, whole, expected):
    percent_col = money.percent(
        F.lit(part).cast(money.TOTAL_TYPE), F.lit(whole).cast(money.TOTAL_TYPE)
    )
    assert spark.range(1).select(percent_col).first()[0] == (
        expected and Decimal(expected)
    )


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Sao_Paulo"])
def test_utc_date_ignores_session_time_zone(spark, settings, zone):
    timestamps = [
        utc(2024, 3, 1),
        utc(2024, 2, 29, 23, 59, 59, 999999),
        utc(1969, 12, 31, 23),
    ]
    with settings({"spark.sql.session.timeZone": zone}):
        utc_dates = (
            spark.range(1)
            .select(*(dates.utc_date(F.lit(ts)) for ts in timestamps))
            .first()
        )
    assert list(utc_dates) == [ts.date() for ts in timestamps]


def test_quarter_end_returns_last_day_of_quarter(spark):
    input_dates = [
        date(2024, 1, 1),
        date(2024, 6, 30),
        date(1969, 11, 5),
        date(9999, 7, 1),
    ]
    result_df = spark.range(1).select(
        *(dates.quarter_end(dates.quarter_index(F.lit(d))) for d in input_dates)
    )
    expected = [
        date(2024, 3, 31),
        date(2024, 6, 30),
        date(1969, 12, 31),
        date(9999, 9, 30),
    ]
    assert list(result_df.first()) == expected

"""Compare reports, customer behavior and model monitoring with independent Python references."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.queries.catalog import QUERIES
from tests.compare import assert_rows_equal
from tests.parallel import run_for_selected_tests
from tests.samples import md5


def round_half_up(value, places=2):
    return Decimal(value).quantize(Decimal(10) ** -places, ROUND_HALF_UP) + 0


def percent(part, total):
    return round_half_up(100 * Decimal(part) / total) if total else None


def cleaned(row):
    """Convert a bronze row to a sale line, or return None if it is invalid."""
    price = row.preco_unitario
    cost = row.custo_unitario
    quantity = row.quantidade
    product_attrs = [row.produto, row.categoria, row.marca]
    if (
        None in (row.data_venda, price, cost, quantity, *product_attrs)
        or not 1 <= quantity < 2**31
    ):
        return None
    amounts = [price, cost, price * quantity, price * quantity - cost * quantity]
    if not all(abs(x) < 1e9 and abs(round_half_up(repr(x))) < 10**8 for x in amounts):
        return None
    price, cost, revenue, profit = (round_half_up(repr(x)) for x in amounts)
    if price < 0 or cost < 0:
        return None
    name = (row.cliente or "").split(",")
    location = (row.localidade or "").split(" - ")
    country, continent = (
        [x.strip(" ") for x in location[:2]] if len(location) > 1 else (None, None)
    )
    product_attrs = [attr.strip(" ") for attr in product_attrs]
    return SimpleNamespace(
        day=row.data_venda,
        year=row.data_venda.year,
        month=row.data_venda.month,
        month_number=12 * row.data_venda.year + row.data_venda.month,
        product=product_attrs[0],
        category=product_attrs[1],
        brand=product_attrs[2],
        product_key=md5("|".join(product_attrs)),
        name=(
            full_name := f"{name[1]} {name[0]}".strip(" ") if len(name) > 1 else None
        ),
        customer=None if full_name is None else md5(full_name),
        country=country,
        continent=continent,
        revenue=revenue,
        profit=profit,
        loaded=row.ingested_timestamp,
    )


def read_tables(data_dir):
    def read_rows(name):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    deduplicated = {
        tuple(vars(row).values()): row for row in read_rows("holdout_predictions")
    }
    return SimpleNamespace(
        lines=[line for line in map(cleaned, read_rows("bronze_vendas")) if line],
        runs={
            run.run_id: run
            for run in read_rows("training_runs")
            if run.run_status == "FINISHED"
        },
        predictions=[
            row for row in deduplicated.values() if row.sk_cliente is not None
        ],
    )


def group_rows(rows, *columns, keep_nulls=False):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(column and getattr(row, column) for column in columns)].append(row)
    return [
        (*key, group) for key, group in groups.items() if keep_nulls or None not in key
    ]


def revenue(lines):
    return sum((line.revenue for line in lines), Decimal(0))


def profit(lines):
    return sum((line.profit for line in lines), Decimal(0))


def get_mode(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def get_top_ten(rows):
    return sorted(rows, key=lambda row: (-row[1], row[0]))[:10]


def top_products_by_profit(data):
    return get_top_ten(
        (name, profit(lines)) for name, lines in group_rows(data.lines, "product")
    )


def top_customers_by_revenue(data):
    return get_top_ten(
        (name, revenue(lines)) for name, lines in group_rows(data.lines, "name")
    )


def revenue_by_category(data):
    return [
        (name, revenue(lines)) for name, lines in group_rows(data.lines, "category")
    ]


def profit_by_continent(data):
    return [
        (name, profit(lines)) for name, lines in group_rows(data.lines, "continent")
    ]


def margin_by_country(data):
    for country, lines in group_rows(data.lines, "country"):
        if revenue(lines) > 0:
            yield country, revenue(lines), profit(lines), percent(
                profit(lines), revenue(lines)
            )


def products_sold_below_cost(data):
    for name, lines in group_rows(data.lines, "product"):
        if losses := [line for line in lines if line.profit < 0]:
            zero_revenue_count = sum(line.revenue == 0 for line in losses)
            yield name, len(lines), len(losses), zero_revenue_count, -profit(
                losses
            ), profit(lines)


def category_growth(data):
    for category, lines in group_rows(data.lines, "category"):
        totals = {
            (y, m): revenue(group) for y, m, group in group_rows(lines, "year", "month")
        }
        previous = 0
        for (year, month), current in sorted(totals.items()):
            baselines = (previous, totals.get((year - 1, month), 0))
            yield category, year, month, current, *(
                percent(current - base, base) for base in baselines
            )
            previous = current


def star_cube(data):
    grouping_sets = product(["year", None], ["category", None], ["continent", None])
    for grouping_id, columns in enumerate(grouping_sets):
        for *key, lines in group_rows(data.lines, *columns, keep_nulls=True):
            measures = (
                revenue(lines),
                profit(lines),
                percent(profit(lines), revenue(lines)),
            )
            yield grouping_id, *key, len(lines), len(
                group_rows(lines, "name")
            ), *measures


def repeat_purchase_cohorts(data):
    cohorts = defaultdict(list)
    for _, lines in group_rows(data.lines, "name"):
        cohorts[min(line.day for line in lines).replace(day=1)] += lines
    for start, cohort_lines in cohorts.items():
        cohort_size = len(group_rows(cohort_lines, "name"))
        for month_number, lines in group_rows(cohort_lines, "month_number"):
            month_offset = month_number - 12 * start.year - start.month
            active = len(group_rows(lines, "name"))
            yield start, month_offset, cohort_size, active, revenue(lines), percent(
                active, cohort_size
            )


def customer_product_spend(data):
    groups = group_rows(data.lines, "customer", "product_key")
    return [(*key, revenue(lines), len(lines)) for *key, lines in groups]


def customer_month_activity(data):
    groups = group_rows(data.lines, "customer", "month")
    return [(*key, len(lines), revenue(lines)) for *key, lines in groups]


def customer_preferences(data):
    for customer, lines in group_rows(data.lines, "customer"):
        categories = [line.category for line in lines]
        category_count = len(set(categories))
        top_brand = get_mode(line.brand for line in lines)
        yield customer, category_count, category_count / len(lines), get_mode(
            categories
        ), top_brand


def customer_weekday_profile(data):
    for customer, lines in group_rows(data.lines, "customer"):
        weekdays = [line.day.isoweekday() for line in lines]
        yield customer, get_mode(weekdays), sum(day > 5 for day in weekdays), max(
            weekdays
        ) > 5


def customer_purchase_velocity(data):
    last_month = max(line.month_number for line in data.lines)
    for customer, lines in group_rows(data.lines, "customer"):
        months = range(min(line.month_number for line in lines), last_month + 1)
        mean_month = Decimal(months[0] + last_month) / 2
        numerator = sum(line.month_number - mean_month for line in lines)
        denominator = sum((month - mean_month) ** 2 for month in months)
        yield customer, len(months), round_half_up(
            numerator / denominator if denominator else 0, 6
        )


def threshold_tuning(data):
    for *model_key, rows in group_rows(data.predictions, "run_id", "model_name"):
        results = []
        for threshold in range(1, 100):
            confusion = Counter(
                (row.purchase_probability > threshold / 100, row.label) for row in rows
            )
            tp = confusion[True, 1]
            fp = confusion[True, 0]
            fn = confusion[False, 1]
            f1 = 2 * tp / (2 * tp + fp + fn or 1)
            results.append((*model_key, threshold, tp, fp, fn, confusion[False, 0], f1))
        best = max(results, key=lambda result: result[-1])
        yield from ((*result, result is best) for result in results)


def score_drift(data):
    finished_predictions = [row for row in data.predictions if row.run_id in data.runs]
    for model, predictions in group_rows(finished_predictions, "model_name"):
        prev_run_id = prev_shares = None
        runs = group_rows(predictions, "run_id")
        for run_id, rows in sorted(
            runs, key=lambda run: (data.runs[run[0]].started_at, run[0])
        ):
            bins = Counter(min(int(10 * row.purchase_probability), 9) for row in rows)
            shares = [(bins[i] + 1) / (len(rows) + 10) for i in range(10)]
            psi = prev_shares and sum(
                (a - b) * math.log(a / b) for a, b in zip(shares, prev_shares)
            )
            yield run_id, model, len(rows), prev_run_id, psi
            prev_run_id, prev_shares = run_id, shares


def purchases_after(data, run_id):
    """Return lines by customer for the 60 days from a run's start, or None if data is incomplete."""
    start = data.runs[run_id].started_at.date() if run_id in data.runs else None
    if start is None or start + timedelta(59) > max(line.day for line in data.lines):
        return None
    return dict(
        group_rows(
            [x for x in data.lines if 0 <= (x.day - start).days < 60], "customer"
        )
    )


def score_lift_deciles(data):
    for run_id, model, rows in group_rows(data.predictions, "run_id", "model_name"):
        if (purchases := purchases_after(data, run_id)) is None:
            continue
        rows.sort(key=lambda row: (-row.purchase_probability, row.sk_cliente))
        base_rate = sum(row.sk_cliente in purchases for row in rows) / len(rows)
        for decile in range(10):
            if bucket := [
                row for i, row in enumerate(rows) if 10 * i // len(rows) == decile
            ]:
                buyers = [
                    purchases[row.sk_cliente]
                    for row in bucket
                    if row.sk_cliente in purchases
                ]
                mean_score = sum(row.purchase_probability for row in bucket) / len(
                    bucket
                )
                lift = len(buyers) / len(bucket) / base_rate if base_rate else None
                sales = revenue(line for lines in buyers for line in lines)
                yield run_id, model, decile + 1, len(bucket), len(
                    buyers
                ), sales, mean_score, lift


STATED = {name: globals()[name] for name in QUERIES if name in globals()}


@pytest.fixture(scope="module")
def results(request, spark, odd_data):
    return run_for_selected_tests(
        request, lambda name: QUERIES[name].run(spark, odd_data).toArrow()
    )


@pytest.mark.parametrize("name", STATED)
def test_matches_python_reference_on_edge_cases(results, odd_data, name):
    actual = results[name].result()
    expected = [
        dict(zip(actual.column_names, row))
        for row in STATED[name](read_tables(odd_data))
    ]
    assert expected
    assert_rows_equal(actual, pa.Table.from_pylist(expected, actual.schema))


def test_feedback_examples_are_point_in_time_correct(spark, small_data):
    data, examples = read_tables(small_data), []
    for run_id, predictions in group_rows(data.predictions, "run_id"):
        if (purchases := purchases_after(data, run_id)) is not None:
            start, scored_keys = data.runs[run_id].started_at, {
                row.sk_cliente for row in predictions
            }
            history = [
                x for x in data.lines if x.loaded < start and x.day < start.date()
            ]
            latest = max(line.day for line in history)
            examples += [
                (
                    start,
                    run_id,
                    key,
                    int(key in purchases),
                    len(lines),
                    latest - max(x.day for x in lines),
                )
                for key, lines in group_rows(history, "customer")
                if key in scored_keys
            ]
    test_start, test_run = max(examples)[:2]
    expected = [
        (
            run_id,
            key,
            "test" if run_id == test_run else "train",
            label,
            purchase_count,
            recency.days,
        )
        for start, run_id, key, label, purchase_count, recency in examples
        if run_id == test_run or (test_start.date() - start.date()).days >= 60
    ]
    rows = QUERIES["feedback_retraining_job"].run(spark, small_data).collect()
    assert sorted(row[:6] for row in rows) == sorted(expected)
    assert len({row.model_name for row in rows}) == 1
    assert all(0 <= row.purchase_probability <= 1 for row in rows)

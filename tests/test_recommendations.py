"""Compare new-customer recommendations with a plain Python reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from starmart.jobs.customers import run_recommendation_experiment
from starmart.plans.recommendations import LIST_LENGTH
from starmart.queries.customers import new_customer_product_lists
from starmart.queries.inputs import sale_lines, pending_lines
from starmart.tables import RECOMMENDATIONS
from tests.compare import assert_rows_equal


def group_by_customer(lines_df):
    lines_by_customer = defaultdict(list)
    columns = ("nome_completo", "data_id", "categoria", "produto", "receita")
    for line in lines_df.select(*columns).collect():
        lines_by_customer[line.nome_completo].append(line)
    lines_by_customer.pop(None, None)
    return lines_by_customer


def get_entry_product_and_later_lines(lines):
    first_day = min(line.data_id for line in lines)
    category_spend = Counter()
    for line in lines:
        if line.data_id == first_day:
            category_spend[line.categoria] += line.receita
    return get_top_ranked(category_spend)[0], [
        line for line in lines if line.data_id > first_day
    ]


def get_top_ranked(counts):
    return sorted(counts, key=lambda name: (-counts[name], name))[:LIST_LENGTH]


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_recommendations_and_outcomes_match_reference(spark, warehouse, request, data):
    data_dir = request.getfixturevalue(data)
    history_df = sale_lines(spark, data_dir)
    recent_df = pending_lines(spark, data_dir)
    control, treatment = run_recommendation_experiment(
        warehouse, history_df, recent_df
    ).collect()

    existing = group_by_customer(history_df)
    buyer_counts = Counter()
    follow_up_counts = defaultdict(Counter)
    for lines in existing.values():
        category, later_lines = get_entry_product_and_later_lines(lines)
        buyer_counts.update({line.produto for line in lines})
        follow_up_counts[category].update({line.produto for line in later_lines})

    assert_rows_equal(
        new_customer_product_lists(spark, data_dir), warehouse.read(RECOMMENDATIONS)
    )
    recommended, arms = defaultdict(list), {}
    for row in warehouse.read(RECOMMENDATIONS).orderBy("posicao").collect():
        recommended[row.nome_completo].append(row.produto)
        arms[row.nome_completo] = row.arm

    outcomes = defaultdict(Counter)
    new_customers = {
        name: lines
        for name, lines in group_by_customer(recent_df).items()
        if name not in existing
    }
    assert set(recommended) == set(new_customers)
    for name, lines in new_customers.items():
        category, later_lines = get_entry_product_and_later_lines(lines)
        personalized = (
            get_top_ranked(follow_up_counts[category])
            if arms[name] == "treatment"
            else []
        )
        assert (
            recommended[name]
            == list(dict.fromkeys(personalized + get_top_ranked(buyer_counts)))[
                :LIST_LENGTH
            ]
        )
        hits = [line for line in later_lines if line.produto in recommended[name]]
        outcomes[arms[name]].update(
            customers=1,
            returning_customers=bool(later_lines),
            hit_customers=bool(hits),
            revenue_after=sum(line.receita for line in later_lines),
            recommended_revenue=sum(line.receita for line in hits),
        )

    for row in (control, treatment):
        assert row.customers > 0
        assert {name: row[name] for name in outcomes[row.arm]} == outcomes[row.arm]
    pooled_rate = (control.hit_customers + treatment.hit_customers) / len(new_customers)
    std_error = math.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / control.customers + 1 / treatment.customers)
    )
    rate_diff = treatment.hit_rate - control.hit_rate
    assert treatment.z_score == (
        pytest.approx(rate_diff / std_error) if std_error else None
    )

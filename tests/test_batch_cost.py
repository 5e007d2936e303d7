"""Tests that incremental processing cost scales with batch size, not stored table size."""

from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace

import pytest

from starmart import tables
from starmart.jobs import refresh, upserts
from starmart.operators import narrowing
from starmart.plans import features, quality
from starmart.plans.silver import to_silver
from starmart.queries import model_quality
from starmart.sources import merge
from starmart.streaming.ingest import ingest
from starmart.streaming.totals import maintain_customer_activity
from tests.failures import stopped_at
from tests.samples import write_export, create_df, make_csv_record, make_sale

STORED_CUSTOMERS, BATCH_CUSTOMERS = 100_000, 100


@contextmanager
def rows_moved(spark):
    """Collect Spark stage metrics for the enclosed jobs: rows shuffled, rows written and task count."""
    sc = spark.sparkContext
    metrics = SimpleNamespace()
    job_group = f"measured {id(metrics)} {sc._jsc.sc().dagScheduler().numTotalJobs()}"
    sc.setJobGroup(job_group, "")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stages = [
        store.lastStageAttempt(x)
        for x in {stage_id for job in jobs for stage_id in job.stageIds}
    ]
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)
    metrics.tasks = sum(stage.numCompleteTasks() for stage in stages)


def add_customers(warehouse, start_id, count, batch_id):
    ids_expr = f"explode(sequence({start_id}, {start_id + count - 1})) AS n"
    base_df = (
        create_df(warehouse.spark, tables.BRONZE, [make_sale()])
        .drop("cliente")
        .selectExpr("*", ids_expr)
    )
    sales_df = base_df.selectExpr("*", "concat('N', n, ', P') AS cliente").drop("n")
    warehouse.append_batch(tables.BRONZE, sales_df, batch_id)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upserts.INCREMENTAL_FEATURES.catch_up, tables.CUSTOMER_FEATURES),
        (refresh.catch_up, tables.DIM_CUSTOMER),
    ],
    ids=["features", "star"],
)
def test_rows_shuffled_and_written_scale_with_batch_size(
    spark, settings, warehouse, job, table
):
    add_customers(warehouse, 0, STORED_CUSTOMERS, batch_id=0)
    job(warehouse)
    add_customers(warehouse, STORED_CUSTOMERS - 50, BATCH_CUSTOMERS, batch_id=1)
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}), rows_moved(
        spark
    ) as metrics:
        job(warehouse)
    assert BATCH_CUSTOMERS <= metrics.shuffled < 15 * BATCH_CUSTOMERS
    assert BATCH_CUSTOMERS <= metrics.written < 3 * BATCH_CUSTOMERS
    assert warehouse.read(table).count() == STORED_CUSTOMERS + 50


def test_activity_batch_writes_only_affected_customers(warehouse):
    for batch_id, count in enumerate([STORED_CUSTOMERS, BATCH_CUSTOMERS]):
        add_customers(warehouse, 0, count, batch_id)
        maintain_customer_activity(warehouse, warehouse.stream(tables.BRONZE))
    versions_df = warehouse.read(tables.CUSTOMER_ACTIVITY.versions)
    assert sorted(
        versions_df.groupBy("batch_id", "total_purchases").count().collect()
    ) == [
        (0, 1, STORED_CUSTOMERS),
        (1, 2, BATCH_CUSTOMERS),
    ]


def test_top_propensity_shuffles_only_top_customer_names(spark, settings, medium_data):
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        top_customers_df = model_quality.top_propensity(spark, medium_data)
        with rows_moved(spark) as metrics:
            top_customers = top_customers_df.collect()
    assert 0 < metrics.shuffled <= 3 * len(top_customers)


def test_find_new_rows_limits_shuffle_above_broadcast_limit(
    spark, settings, monkeypatch
):
    for name in ("with_keys", "likely_with_keys"):
        monkeypatch.setattr(
            merge, name, partial(getattr(narrowing, name), max_rows=200)
        )
    existing_df = spark.range(STORED_CUSTOMERS).selectExpr("md5(string(id)) AS key")
    batch_df = spark.range(-1000, 1000).selectExpr("md5(string(id)) AS key")
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}), rows_moved(
        spark
    ) as metrics:
        new_rows = merge.find_new_rows(batch_df, existing_df, ["key"]).collect()
    assert (
        sorted(new_rows) == sorted(batch_df.subtract(existing_df).collect())
        and len(new_rows) == 1000
    )
    assert metrics.shuffled < STORED_CUSTOMERS / 10


def test_with_keys_limits_shuffle_above_broadcast_limit(spark, settings):
    df = spark.range(STORED_CUSTOMERS)
    keys_df = spark.range(-1000, 1000)
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}), rows_moved(
        spark
    ) as metrics:
        matched_rows = narrowing.with_keys(df, keys_df, max_rows=200).collect()
    assert sorted(row.id for row in matched_rows) == list(range(1000))
    assert metrics.shuffled < STORED_CUSTOMERS / 10


@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_with_keys_returns_exact_matches_when_filter_is_saturated(spark, key_type):
    df = spark.range(4000).selectExpr("nullif(id DIV 2, 4) AS key")
    keys_df = spark.range(0, 2000, 2).selectExpr(f"{key_type}(nullif(id, 4)) AS key")
    matched_rows = narrowing.with_keys(df, keys_df, max_rows=10).collect()
    assert sorted(row.key for row in matched_rows) == sorted(
        2 * [0, 2, *range(6, 2000, 2)]
    )


def test_file_listing_avoids_one_task_per_export(spark, settings, warehouse, landing):
    num_exports = 40 * spark.sparkContext.defaultParallelism
    for i in range(num_exports):
        (landing / f"shop_{i}").mkdir()
        write_export(landing / f"shop_{i}", "sales.csv", [make_csv_record()])
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with settings({parallelism_key: 10_000}), rows_moved(spark) as metrics:
        ingest(warehouse, str(landing))
        assert spark.conf.get(parallelism_key) == "10000"
    assert metrics.tasks < num_exports / 2
    assert warehouse.read(tables.BRONZE).count() == num_exports


def test_product_sets_split_hot_keys_and_deduplicate_products(spark):
    lines_df = spark.range(20_000).selectExpr(
        "if(id < 10, 'rare', 'hot') AS customer", "md5(string(id % 5000)) AS sk_produto"
    )
    product_sets = features.product_sets(lines_df, "customer").collect()
    pairs = [(row.customer, key.hex()) for row in product_sets for key in row.products]
    assert sorted(pairs) == sorted(map(tuple, lines_df.distinct().collect()))
    assert max(len(row.products) for row in product_sets) < 100


def add_purchases(warehouse, customers, products, batch_id):
    base_df = create_df(warehouse.spark, tables.BRONZE, [make_sale()]).drop(
        "cliente", "produto"
    )
    purchases_df = warehouse.spark.range(customers * products).selectExpr(
        f"concat('N', id DIV {products}, ', P') AS cliente",
        f"string(id % {products}) AS produto",
    )
    warehouse.append_batch(
        tables.BRONZE, purchases_df.crossJoin(base_df.hint("broadcast")), batch_id
    )


def test_feature_rebuild_shuffles_fewer_rows_than_purchases(spark, warehouse):
    add_purchases(warehouse, customers=2000, products=20, batch_id=0)
    with rows_moved(spark) as metrics:
        upserts.INCREMENTAL_FEATURES.rebuild(warehouse)
    assert metrics.shuffled < 2000 * 20
    counts_df = upserts.read_feature_table(warehouse).groupBy("unique_products").count()
    assert counts_df.collect() == [(20, 2000)]


def test_feature_rebuild_is_retried_after_failure_following_products_write(warehouse):
    for batch_id in range(3):
        add_purchases(warehouse, customers=1, products=batch_id + 1, batch_id=batch_id)
        if batch_id == 0:
            upserts.INCREMENTAL_FEATURES.rebuild(warehouse)
    with stopped_at("overwrite", tables.CUSTOMER_PRODUCTS, after=True):
        upserts.INCREMENTAL_FEATURES.rebuild(warehouse)
    (customer,) = upserts.upsert_feature_table(warehouse).collect()
    assert (customer.total_purchases, customer.unique_products) == (6, 3)


def test_duplicate_detection_shuffles_only_hashes_of_unique_lines(spark, warehouse):
    for batch_id, count in enumerate([STORED_CUSTOMERS, BATCH_CUSTOMERS]):
        add_customers(warehouse, 0, count, batch_id)
    with rows_moved(spark) as metrics:
        duplicates = quality.find_duplicate_lines(
            to_silver(warehouse.read(tables.BRONZE))
        ).collect()
    assert [row.copies for row in duplicates] == [2] * BATCH_CUSTOMERS
    assert metrics.shuffled < STORED_CUSTOMERS + 10 * BATCH_CUSTOMERS


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    line_df = to_silver(create_df(spark, tables.BRONZE, [make_sale()])).drop(
        "pais", "continente"
    )
    # Spark's hash functions skip nulls, so these two locations collide.
    locations_expr = "stack(2, 'Sul', NULL, NULL, 'Sul') AS (pais, continente)"
    assert (
        quality.find_duplicate_lines(line_df.selectExpr("*", locations_expr)).collect()
        == []
    )


def test_ingest_coalesces_small_exports_into_few_bronze_files(
    spark, warehouse, landing
):
    num_cores = spark.sparkContext.defaultParallelism
    for i in range(100 * num_cores):
        write_export(landing, f"sales_{i}.csv", [make_csv_record()])
    ingest(warehouse, str(landing))
    bronze_df = warehouse.read(tables.BRONZE)
    assert (
        bronze_df.count() == 100 * num_cores
        and len(bronze_df.inputFiles()) <= num_cores + 1
    )

"""Incremental table updates from new exports or a stream of bronze rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart import tables
from starmart.concurrency import run_concurrently
from starmart.jobs import refresh, upserts, withdrawal
from starmart.plans import export_audit, star
from starmart.queries import sql
from starmart.queries.audits import RESENT_EXPORTS_REPORT_SQL
from starmart.queries.inputs import (
    empty_warehouse,
    history_warehouse,
    landing_folder,
    sale_lines,
    pending_lines,
)
from starmart.queries.sql import (
    ALL_LINES_CTES,
    FACT_COLUMNS,
    FEATURES_CTES,
    IS_NEW,
    KEY_USAGE_CTES,
    LINES_CTES,
    total,
)
from starmart.sources.dataset import Dataset
from starmart.sources.landing import file_id_from_path
from starmart.streaming import totals
from starmart.streaming.ingest import ingest
from starmart.streaming.star import maintain_star


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dimensions, then upsert the members found in the pending exports."""
    warehouse = empty_warehouse(spark)
    refresh.insert_members(warehouse, sale_lines(spark, data_dir))
    return refresh.upsert_dimensions(warehouse, pending_lines(spark, data_dir))


DIMENSION_UPSERT_SQL = f"""
WITH {ALL_LINES_CTES}, {KEY_USAGE_CTES}
SELECT table_name, key AS surrogate_key, count(DISTINCT member) AS member_rows,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'matched'
            ELSE 'untouched' END AS merge_state
FROM key_uses WHERE key IS NOT NULL GROUP BY 1, 2"""


def fact_lookup_stored_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up keys for pending sale lines in the stored dimensions; unmatched keys become null."""
    warehouse = empty_warehouse(spark)
    dimensions = (star.DATE, star.LOCATION, star.CUSTOMER)
    refresh.insert_members(warehouse, sale_lines(spark, data_dir), dimensions)
    dimension_dfs = {
        dimension: warehouse.read(dimension.table) for dimension in dimensions
    }
    return star.resolve_dimension_keys(
        star.to_fact(pending_lines(spark, data_dir)), dimension_dfs
    )


FACT_LOOKUP_STORED_DIMENSIONS_SQL = f"""
WITH {ALL_LINES_CTES},
earlier AS (FROM lines WHERE NOT ({IS_NEW})),
incoming AS (
    SELECT {FACT_COLUMNS}, sk_data IN (SELECT sk_data FROM earlier) AS known_day
    FROM lines WHERE {IS_NEW}
)
SELECT * EXCLUDE known_day REPLACE (
    if(known_day, sk_data, NULL) AS sk_data, if(known_day, mes, NULL) AS mes,
    if(known_day, nome_mes, NULL) AS nome_mes,
    if(sk_cliente IN (SELECT sk_cliente FROM earlier), sk_cliente, NULL) AS sk_cliente,
    if(sk_localidade IN (SELECT sk_localidade FROM earlier), sk_localidade, NULL) AS sk_localidade
)
FROM incoming"""


def monthly_trend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending exports into stored monthly totals and report the restated months."""
    warehouse = history_warehouse(spark, data_dir)
    upserts.INCREMENTAL_MONTHLY_TOTALS.rebuild(warehouse)
    ingest(warehouse, landing_folder(spark, data_dir))
    return upserts.upsert_monthly_totals(warehouse)


MONTHLY_TREND_RESTATEMENT_SQL = f"""
WITH {ALL_LINES_CTES}
SELECT ano, mes, (sum(receita) FILTER (NOT ({IS_NEW})))::DECIMAL(20,2) AS receita_before,
       count(*) FILTER ({IS_NEW}) AS added_lines,
       {total("receita")} AS receita_total, {total("lucro")} AS lucro_total,
       CASE WHEN receita_before IS NULL THEN 'inserted' WHEN added_lines > 0 THEN 'updated'
            ELSE 'untouched' END AS merge_state
FROM lines GROUP BY 1, 2"""


def customer_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, then upsert the changes from the pending exports."""
    warehouse = history_warehouse(spark, data_dir)
    upserts.INCREMENTAL_FEATURES.rebuild(warehouse)
    ingest(warehouse, landing_folder(spark, data_dir))
    return upserts.upsert_feature_table(warehouse)


CUSTOMER_FEATURES_UPSERT_SQL = f"""
WITH {ALL_LINES_CTES}, {FEATURES_CTES},
states AS (
    SELECT sk_cliente,
           CASE WHEN bool_and({IS_NEW}) THEN 'inserted' WHEN bool_or({IS_NEW}) THEN 'updated'
                ELSE 'aged' END AS merge_state
    FROM named GROUP BY 1
)
FROM features JOIN states USING (sk_cliente)"""


def withdrawn_exports_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending exports, roll back duplicate files, and compare control totals per table."""
    dataset = Dataset(spark, data_dir)
    warehouse = history_warehouse(spark, data_dir)
    jobs = (
        refresh.catch_up,
        upserts.INCREMENTAL_MONTHLY_TOTALS.catch_up,
        upserts.INCREMENTAL_FEATURES.catch_up,
    )
    catch_up_tasks = [partial(job, warehouse) for job in jobs]
    run_concurrently(spark, catch_up_tasks)
    ingest(warehouse, landing_folder(spark, data_dir))
    run_concurrently(spark, catch_up_tasks)

    duplicates_df = export_audit.find_duplicate_files(
        dataset.erp_files(), dataset.erp_records()
    )
    ingested_df = warehouse.read(tables.TRACED_BRONZE).select("source_file").distinct()
    rollback_files_df = ingested_df.withColumn(
        "file_id", file_id_from_path("source_file")
    ).join(duplicates_df, "file_id")

    before_df = withdrawal.compute_control_totals(warehouse).alias("before")
    withdrawal.withdraw_files(warehouse, rollback_files_df)
    after_df = withdrawal.compute_control_totals(warehouse).alias("after")
    metric_exprs = (
        f"{stage}.{metric} AS {metric}_{stage}"
        for metric in ("rows", "receita")
        for stage in ("before", "after")
    )
    return before_df.join(after_df, "table_name").selectExpr(
        "table_name", *metric_exprs
    )


def _control_totals_sql(stage: str, files: str) -> str:
    """Build SQL for the control totals of the nine tables.

    The totals cover historical sales and the exports matching the `files` predicate.
    """
    revenue_expr = "coalesce(sum(receita), 0)::DECIMAL(30,2)"
    return f"""
WITH {sql.EXPORTS_CTES},
taken AS (FROM bronze_vendas UNION ALL BY NAME {sql.TYPED_FIELDS} FROM records WHERE {files}),
{sql.sale_lines_ctes("taken")}, {KEY_USAGE_CTES}
SELECT unnest(['silver', 'fct_vendas']) AS table_name, count(*) AS rows_{stage},
       {revenue_expr} AS receita_{stage}
FROM lines
UNION ALL SELECT 'bronze', count(*), NULL FROM taken
UNION ALL SELECT 'monthly_trend', count(DISTINCT (ano, mes)), {revenue_expr} FROM lines
UNION ALL SELECT 'customer_features', count(DISTINCT sk_cliente), {revenue_expr} FROM named
UNION ALL
SELECT table_name, count(DISTINCT member) FILTER (key IS NOT NULL), NULL FROM key_uses GROUP BY 1"""


_NOT_RESENT = f"file_id NOT IN (SELECT file_id FROM ({RESENT_EXPORTS_REPORT_SQL}))"

WITHDRAWN_EXPORTS_ROLLBACK_SQL = f"""
SELECT table_name, rows_before, rows_after, receita_before, receita_after
FROM ({_control_totals_sql("before", "true")})
JOIN ({_control_totals_sql("after", _NOT_RESENT)}) USING (table_name)"""


def stream_star_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver and the star schema; return facts with dates and customer names."""
    warehouse = empty_warehouse(spark)
    maintain_star(warehouse, Dataset(spark, data_dir).bronze_stream())
    return refresh.load_star(warehouse).fact_with("data_id", "nome_completo")


STREAM_STAR_MAINTENANCE_SQL = f"""
WITH {LINES_CTES} SELECT {FACT_COLUMNS}, data_venda AS data_id, nome_completo FROM lines"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue and profit per category from a bronze stream, including late data."""
    warehouse = empty_warehouse(spark)
    totals.maintain_daily_revenue(warehouse, Dataset(spark, data_dir).bronze_stream())
    return warehouse.read(tables.DAILY_REVENUE).drop("ano")


STREAM_DAILY_REVENUE_SQL = f"""
WITH {LINES_CTES}
SELECT data_venda, categoria, count(*) AS line_count, sum(quantidade)::BIGINT AS quantidade_total,
       {total("receita")} AS receita_total, {total("lucro")} AS lucro_total
FROM lines GROUP BY ALL"""


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's purchase count, purchase days and revenue from a bronze stream."""
    warehouse = empty_warehouse(spark)
    totals.maintain_customer_activity(
        warehouse, Dataset(spark, data_dir).bronze_stream()
    )
    return warehouse.read(tables.CUSTOMER_ACTIVITY).drop("buying_days")


STREAM_CUSTOMER_ACTIVITY_SQL = f"""
WITH {LINES_CTES}
SELECT sk_cliente, count(*) AS total_purchases, {total("receita")} AS total_revenue,
       count(DISTINCT data_venda) AS dias_compra, min(data_venda) AS first_purchase_date,
       max(data_venda) AS last_purchase_date
FROM named GROUP BY 1"""


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a log of received, filtered, rejected and valid row counts per load."""
    warehouse = empty_warehouse(spark)
    totals.maintain_load_quality(warehouse, Dataset(spark, data_dir).bronze_stream())
    return warehouse.read(tables.LOAD_QUALITY).drop("load_year")


STREAM_LOAD_QUALITY_SQL = f"""
WITH {LINES_CTES}
SELECT ingested_timestamp, count(*) AS bronze_rows, count(*) FILTER (filtered) AS filtered_rows,
       count(*) FILTER (NOT filtered AND broken <> []) AS rejected_rows,
       count(*) FILTER (broken = []) AS kept_rows,
       count(*) FILTER (broken = [] AND (raw.cliente LIKE '%,%') IS NOT TRUE) AS without_customer,
       count(*) FILTER (broken = [] AND (raw.localidade LIKE '% - %') IS NOT TRUE)
           AS without_location
FROM judged GROUP BY 1"""

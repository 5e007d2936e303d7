"""Data-quality reports on the exports and on every layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.jobs import intake, refresh
from starmart.plans import export_audit, master_data, quality
from starmart.queries import inputs, sql
from starmart.queries.sql import (
    ALL_LINES_CTES,
    EXPORTS_CTES,
    KEY_USAGE_CTES,
    LINES_CTES,
    total,
)
from starmart.sources.dataset import Dataset
from starmart.sources.landing import file_id_from_path
from starmart.tables import BRONZE, QUARANTINE

_EXPECTED_HEADERS = """['Data da Venda', 'Produto', 'Categoria', 'PrecoUnitario', 'Custo Unitário',
    'Marca', 'Qtd. Vendida', 'Nome Cliente', 'Localidade']"""


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for each data-quality rule on the silver and fact tables."""
    return quality.expectation_report(Dataset(spark, data_dir).bronze())


EXPECTATION_REPORT_SQL = f"""
WITH {LINES_CTES}
SELECT layer, rule_name, count(*) FILTER (failed) AS failed_rows, count(*) AS checked_rows
FROM (
    SELECT 'silver' AS layer, unnest({[*sql.SILVER_RULES, "amounts_fit"]}) AS rule_name,
           list_contains(broken, rule_name) AS failed
    FROM judged WHERE NOT filtered
    UNION ALL
    SELECT 'fact',
           unnest(['valid_quantidade', 'quantidade_positiva', 'valid_preco', 'valid_custo']),
           unnest([quantidade IS NULL, quantidade <= 0, preco_unitario < 0, custo_unitario < 0])
    FROM silver
)
GROUP BY ALL"""


def rejected_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every bronze row excluded from silver, unchanged and with its rejection reasons."""
    warehouse = inputs.empty_warehouse(spark)
    refresh.refresh_quarantine(warehouse, Dataset(spark, data_dir).bronze())
    return warehouse.read(QUARANTINE)


REJECTED_LINES_QUARANTINE_SQL = f"""
WITH {LINES_CTES}
SELECT unnest(raw),
       if(filtered, 'required_missing', array_to_string(list_sort(broken), ',')) AS reasons
FROM judged WHERE broken <> []"""


def key_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dimension's key uniqueness, nulls and referential integrity after a refresh."""
    return quality.check_key_constraints(
        refresh.load_star(inputs.refreshed_warehouse(spark, data_dir))
    )


KEY_CONSTRAINT_REPORT_SQL = f"""
WITH {ALL_LINES_CTES}, {KEY_USAGE_CTES},
keys AS (
    SELECT table_name, key, count(DISTINCT member) FILTER (key IS NOT NULL) AS holders,
           count(*) AS uses
    FROM key_uses GROUP BY ALL
)
SELECT table_name, sum(holders)::BIGINT AS member_rows, 0::BIGINT AS rows_with_nulls,
       count(*) FILTER (holders > 1) AS duplicate_keys,
       sum(if(key IS NULL, uses, 0))::BIGINT AS fact_null_keys, 0::BIGINT AS fact_orphans,
       sum(if(holders > 1, uses, 0))::BIGINT AS fact_ambiguous
FROM keys GROUP BY 1"""


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and locations whose keys will collide once pending exports are ingested."""
    lines = inputs.sale_lines(spark, data_dir).unionByName(
        inputs.pending_lines(spark, data_dir)
    )
    return master_data.key_collisions(lines)


SURROGATE_KEY_COLLISIONS_SQL = f"""
WITH {ALL_LINES_CTES}
SELECT table_name, surrogate_key, member, count(*) AS line_count, {total("receita")} AS receita
FROM (
    SELECT 'dim_produto' AS table_name, sk_produto AS surrogate_key, receita,
           to_json(struct_pack(produto, categoria, marca))::VARCHAR AS member
    FROM lines
    UNION ALL
    SELECT 'dim_localidade', sk_localidade, receita, to_json(struct_pack(pais, continente))::VARCHAR
    FROM located
)
GROUP BY 1, 2, 3 QUALIFY count(*) OVER (PARTITION BY table_name, surrogate_key) > 1"""


def spelling_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ from a more common spelling only in case, accents or whitespace."""
    return master_data.spelling_variants(inputs.sale_lines(spark, data_dir))


def resent_exports_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pending exports so they can be removed before being double-counted."""
    dataset = Dataset(spark, data_dir)
    return export_audit.find_duplicate_files(dataset.erp_files(), dataset.erp_records())


RESENT_EXPORTS_REPORT_SQL = f"""
WITH {EXPORTS_CTES},
contents AS (SELECT file_id, list_sort(list(record_text)) AS texts FROM records GROUP BY 1)
SELECT file_id, file_name,
       first(file_id) OVER (PARTITION BY header_text, texts ORDER BY arrived_at, file_id)
           AS original_file_id,
       len(texts) AS record_count
FROM erp_files JOIN contents USING (file_id) QUALIFY file_id <> original_file_id"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each pending export for header drift, ragged records and values in the noise column."""
    dataset = Dataset(spark, data_dir)
    return export_audit.file_audit(dataset.erp_files(), dataset.erp_records())


CSV_FILE_AUDIT_SQL = f"""
WITH {EXPORTS_CTES},
drift AS (
    SELECT file_id, {_EXPECTED_HEADERS} AS expected,
           [h FOR h IN expected IF h NOT IN headers] AS missing,
           [h FOR h IN list_distinct(headers) IF h NOT IN expected AND h <> 'Unnamed: 9'] AS extra
    FROM files
)
SELECT file_id, count(line_no) AS record_count,
       count(*) FILTER (len(fields) < len(headers)) AS short_records,
       count(*) FILTER (len(fields) > len(headers)) AS long_records,
       count({sql.field("Unnamed: 9")}) AS noise_values,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_headers,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_headers
FROM drift LEFT JOIN records USING (file_id) GROUP BY ALL"""


def csv_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of every unparseable date or number in the pending exports."""
    dataset = Dataset(spark, data_dir)
    return export_audit.rescued_values(dataset.erp_files(), dataset.erp_records())


CSV_RESCUED_VALUES_SQL = f"WITH {EXPORTS_CTES}" + "\nUNION ALL".join(
    f"""
SELECT file_id, line_no, '{column}' AS column_name, {sql.field(header)} AS raw_value
FROM records WHERE raw_value IS NOT NULL AND {parse(header)} IS NULL"""
    for column, header, parse in (
        ("data_venda", "Data da Venda", sql.date_field),
        ("preco_unitario", "PrecoUnitario", sql.number_field),
        ("custo_unitario", "Custo Unitário", sql.number_field),
        ("quantidade", "Qtd. Vendida", sql.number_field),
    )
)


def landing_folder_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and ingest the landing folder, and report each export's contribution to silver."""
    file_stats = intake.audit_and_ingest(
        inputs.empty_warehouse(spark), inputs.landing_folder(spark, data_dir)
    )
    count_columns = (
        "noise_values",
        "ragged_records",
        "rescued_values",
        "bronze_rows",
        "silver_rows",
    )
    # A large export is split into several files with the same header.
    return file_stats.groupBy(file_id_from_path("source_file").alias("file_id")).agg(
        *(F.min(name).alias(name) for name in ("missing_headers", "extra_headers")),
        *(F.sum(name).alias(name) for name in count_columns),
        money.total("receita_total").alias("receita_total"),
    )


LANDING_FOLDER_INTAKE_SQL = f"""
WITH {EXPORTS_CTES},
traced AS ({sql.TYPED_FIELDS}, NULL AS ingested_timestamp, file_id FROM records),
{sql.sale_lines_ctes("traced")},
rescued AS (SELECT file_id, count(*) AS n FROM ({CSV_RESCUED_VALUES_SQL}) GROUP BY 1),
kept AS (SELECT raw.file_id AS file_id, receita FROM judged WHERE broken = [])
SELECT file_id, missing_headers, extra_headers, noise_values,
       short_records + long_records AS ragged_records, coalesce(n, 0) AS rescued_values,
       record_count AS bronze_rows, count(receita) AS silver_rows,
       {total("receita")} AS receita_total
FROM ({CSV_FILE_AUDIT_SQL}) LEFT JOIN rescued USING (file_id) LEFT JOIN kept USING (file_id)
GROUP BY ALL"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bronze schema, and count each column's null, unusable and distinct values."""
    return quality.column_profile(Dataset(spark, data_dir).bronze_as_stored())


_UNUSABLE = {"string": "trim(v, ' ') = ''", "double": "NOT isfinite(v)"}

BRONZE_COLUMN_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(*) FILTER ({_UNUSABLE.get(data_type, "false")}) AS unusable_count,
       count(DISTINCT v) AS distinct_count,
       {"max(length(v))" if data_type == "string" else "NULL"}::INT AS max_length
FROM (SELECT {column} AS v FROM bronze_vendas)"""
    for column, data_type in BRONZE.columns.items()
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze rows by month, and report revenue with no customer or location."""
    return quality.layer_reconciliation(Dataset(spark, data_dir).bronze())


LAYER_RECONCILIATION_SQL = f"""
WITH {LINES_CTES}
SELECT coalesce(strftime(data_venda, '%Y-%m'), 'unknown') AS sale_month, count(*) AS bronze_rows,
       count(*) FILTER (filtered) AS filtered_rows,
       count(*) FILTER (NOT filtered AND broken <> []) AS rejected_rows,
       count(*) FILTER (broken = []) AS fact_rows,
       {total("receita", "broken = []")} AS receita_total,
       {total("receita", "broken = [] AND nome_completo IS NULL")} AS receita_sem_cliente,
       {total("receita", "broken = [] AND pais || continente IS NULL")} AS receita_sem_localidade
FROM judged GROUP BY 1"""


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale lines and the excess revenue they add."""
    return quality.find_duplicate_lines(inputs.silver_rows(spark, data_dir))


REPEATED_LINES_REPORT_SQL = f"""
WITH {LINES_CTES}
SELECT *, (receita * (copies - 1))::DECIMAL(20,2) AS surplus_receita
FROM (
    SELECT * EXCLUDE ingested_timestamp, count(*) AS copies,
           count(DISTINCT ingested_timestamp) AS loads
    FROM silver GROUP BY ALL
)
WHERE copies > 1"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze ingestion delays and the revenue that arrived after month-end close."""
    return quality.late_arrivals(inputs.sale_lines(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {LINES_CTES}
SELECT ano, mes, count(*) AS line_count, count(*) FILTER (loaded - data_venda > 1) AS late_lines,
       max(loaded - data_venda)::INT AS max_delay_days, {total("receita")} AS receita_total,
       {total("receita", "loaded > make_date(ano, mes, 1) + INTERVAL 1 MONTH")}
           AS receita_after_close
FROM (SELECT *, {sql.utc_date("ingested_timestamp")} AS loaded FROM lines) GROUP BY ALL"""

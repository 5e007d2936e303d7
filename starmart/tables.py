"""Schema, key and storage layout definitions for all stored tables.

Column names follow the ERP's Portuguese naming; see the README for a glossary.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from starmart.functions.money import (
    AVERAGE_TYPE,
    MONEY_TYPE,
    SMALL_PERCENT_TYPE,
    TOTAL_TYPE,
)


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types do not match the table schema."""


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table at `<layer>/<name>`. `columns` maps each name to its Spark SQL type.

    A `versioned` table is stored in `versions`; the latest version per key is the current record.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    versioned: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @cached_property
    def versions(self) -> "Table":
        """The physical table. For versioned tables, it adds the `batch_id` that wrote each row."""
        if not self.versioned:
            return self
        return Table(
            self.layer, f"{self.name}/versions", {**self.columns, "batch_id": "bigint"}
        )

    @property
    def age_sql(self) -> str:
        """SQL expression that ranks the versions of each key, starting at 1 for the latest."""
        return f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY batch_id DESC)"

    def newest(self, versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.selectExpr("*", f"{self.age_sql} AS age")
            .filter("age = 1")
            .drop("age")
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate that column names and types match exactly, then select them in schema order."""
        missing = [column for column in self.columns.items() if column not in df.dtypes]
        unexpected = [
            column for column in df.dtypes if column not in self.columns.items()
        ]
        if missing or unexpected:
            raise SchemaMismatchError(
                f"{self}: missing {missing}, unexpected {unexpected}"
            )
        return df.selectExpr(*self.columns)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


# Raw ERP exports: one row per file, and one row per line after the header.

ERP_FILES = Table(
    "raw",
    "erp_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp",
        "header_text": "string",
    },
    key=("file_id",),
)

ERP_RECORDS = Table(
    "raw",
    "erp_records",
    {"file_id": "bigint", "line_no": "bigint", "record_text": "string"},
    key=("file_id", "line_no"),
)

# Results of the latest audit of the files in a landing directory.

FILE_AUDIT = Table(
    "bronze",
    "file_audit",
    {
        "source_file": "string",
        "record_count": "bigint",
        "short_records": "bigint",
        "long_records": "bigint",
        "noise_values": "bigint",
        "missing_headers": "string",
        "extra_headers": "string",
    },
    key=("source_file",),
)

RESCUED_VALUES = Table(
    "bronze",
    "rescued_values",
    {
        "source_file": "string",
        "line_no": "bigint",
        "column_name": "string",
        "raw_value": "string",
    },
    key=("source_file", "line_no", "column_name"),
)

# Sales line items: raw (bronze), cleaned (silver) and quarantined.

BRONZE = Table(
    "bronze",
    "sales_retail",
    {
        "data_venda": "date",
        "produto": "string",
        "categoria": "string",
        "preco_unitario": "double",
        "custo_unitario": "double",
        "marca": "string",
        "quantidade": "double",
        "cliente": "string",
        "localidade": "string",
        "ingested_timestamp": "timestamp",
    },
)

# The bronze table with each row's source file path for lineage (null for imported history).
TRACED_BRONZE = replace(BRONZE, columns={**BRONZE.columns, "source_file": "string"})

_LINE_MEASURES = {
    "quantidade": "int",
    "preco_unitario": MONEY_TYPE,
    "custo_unitario": MONEY_TYPE,
    "receita": MONEY_TYPE,
    "lucro": MONEY_TYPE,
}

SILVER = Table(
    "silver",
    "sales_retail",
    {
        "data_venda": "date",
        "produto": "string",
        "categoria": "string",
        "marca": "string",
        **_LINE_MEASURES,
        "nome_completo": "string",
        "pais": "string",
        "continente": "string",
        "ingested_timestamp": "timestamp",
    },
)

QUARANTINE = Table("silver", "rejected_lines", {**BRONZE.columns, "reasons": "string"})

# Star schema. Dimension columns must not be null.

DIM_CUSTOMER = Table(
    "gold",
    "dim_cliente",
    {"sk_cliente": "string", "nome_completo": "string"},
    key=("sk_cliente",),
)

DIM_PRODUCT = Table(
    "gold",
    "dim_produto",
    {
        "sk_produto": "string",
        "produto": "string",
        "categoria": "string",
        "marca": "string",
    },
    key=("sk_produto",),
)

DIM_LOCATION = Table(
    "gold",
    "dim_localidade",
    {"sk_localidade": "string", "pais": "string", "continente": "string"},
    key=("sk_localidade",),
)

DIM_DATE = Table(
    "gold",
    "dim_tempo",
    {
        "sk_data": "string",
        "data_id": "date",
        "dia": "int",
        "mes": "int",
        "ano": "int",
        "trimestre": "int",
        "nome_mes": "string",
    },
    key=("sk_data",),
)

FACT = Table(
    "gold",
    "fct_vendas",
    {
        "sk_data": "string",
        "sk_produto": "string",
        "sk_cliente": "string",
        "sk_localidade": "string",
        **_LINE_MEASURES,
        "margem_percentual": SMALL_PERCENT_TYPE,
        "mes": "int",
        "nome_mes": "string",
    },
)

# Incremental aggregates. Each batch appends new versions or overwrites only affected partitions.

MONTHLY_TOTALS = Table(
    "gold",
    "monthly_totals",
    {
        "ano": "int",
        "mes": "int",
        "nome_mes": "string",
        "line_count": "bigint",
        "receita_total": TOTAL_TYPE,
        "lucro_total": TOTAL_TYPE,
    },
    key=("ano", "mes", "nome_mes"),
    versioned=True,
)

DAILY_REVENUE = Table(
    "gold",
    "daily_revenue",
    {
        "data_venda": "date",
        "categoria": "string",
        "line_count": "bigint",
        "quantidade_total": "bigint",
        "receita_total": TOTAL_TYPE,
        "lucro_total": TOTAL_TYPE,
        "ano": "int",
    },
    key=("data_venda", "categoria"),
    partition_by="ano",
)

LOAD_QUALITY = Table(
    "silver",
    "load_quality",
    {
        "ingested_timestamp": "timestamp",
        "bronze_rows": "bigint",
        "filtered_rows": "bigint",
        "rejected_rows": "bigint",
        "kept_rows": "bigint",
        "without_customer": "bigint",
        "without_location": "bigint",
        "load_year": "int",
    },
    key=("ingested_timestamp",),
    partition_by="load_year",
)

CUSTOMER_ACTIVITY = Table(
    "gold",
    "customer_activity",
    {
        "sk_cliente": "string",
        "total_purchases": "bigint",
        "total_revenue": TOTAL_TYPE,
        "dias_compra": "bigint",
        "first_purchase_date": "date",
        "last_purchase_date": "date",
        "buying_days": "array<date>",
    },
    key=("sk_cliente",),
    versioned=True,
)

# Feature store.

FEATURE_COLUMNS = {
    "sk_cliente": "string",
    "total_purchases": "bigint",
    "total_revenue": TOTAL_TYPE,
    "total_quantity": "bigint",
    "avg_ticket": AVERAGE_TYPE,
    "unique_products": "bigint",
    "unique_products_count": "bigint",
    "last_purchase_date": "date",
    "first_purchase_date": "date",
    "avg_margin": "decimal(9,6)",
    "total_profit": TOTAL_TYPE,
    "recency_days": "int",
    "customer_lifetime_days": "int",
    "avg_monthly_purchases": "double",
    "category_diversity": "double",
    "n_categories_visited": "bigint",
    "avg_purchases_per_month": "double",
    "std_purchases_per_month": "double",
    "nome_completo": "string",
}

MONTH_COUNTS = tuple(f"lines_in_month_{month}" for month in range(1, 13))

# The sums behind the averages are stored with the features to allow incremental updates.
# Recency changes daily for every customer, so it is derived from LATEST_SALES at read time.
CUSTOMER_FEATURES = Table(
    "features",
    "customer_features",
    {
        **{
            name: dtype
            for name, dtype in FEATURE_COLUMNS.items()
            if name != "recency_days"
        },
        "margin_sum": TOTAL_TYPE,
        "margin_lines": "bigint",
        **dict.fromkeys(MONTH_COUNTS, "bigint"),
    },
    key=("sk_cliente",),
    versioned=True,
)

CUSTOMER_PRODUCTS = Table(
    "features",
    "customer_products",
    {"sk_cliente": "string", "sk_produto": "string", "batch_id": "bigint"},
    key=("sk_cliente", "sk_produto"),
)

# The latest sale date in each feature update, including anonymous sales.
LATEST_SALES = Table("features", "latest_sales", {"data_id": "date"})

FEATURE_SNAPSHOTS = Table(
    "features",
    "customer_feature_snapshots",
    {
        "snapshot_date": "date",
        "sk_cliente": "string",
        "total_purchases": "bigint",
        "total_revenue": TOTAL_TYPE,
        "unique_products": "bigint",
        "recency_days": "int",
        "customer_lifetime_days": "int",
    },
    key=("snapshot_date", "sk_cliente"),
    partition_by="snapshot_date",
)

# Training run history and model outputs.

TRAINING_RUNS = Table(
    "ml",
    "training_runs",
    {
        "run_id": "bigint",
        "run_name": "string",
        "started_at": "timestamp",
        "run_status": "string",
        "n_features": "int",
    },
    key=("run_id",),
)

RUN_METRICS = Table(
    "ml",
    "run_metrics",
    {
        "run_id": "bigint",
        "model_name": "string",
        "auc": "double",
        "accuracy": "double",
        "is_best": "boolean",
        "n_features": "int",
        "feature_names": "string",
        "customers": "bigint",
        "test_rows": "bigint",
        "model_version": "int",
    },
    key=("run_id", "model_name"),
)

HOLDOUT_PREDICTIONS = Table(
    "ml",
    "holdout_predictions",
    {
        "run_id": "bigint",
        "model_name": "string",
        "sk_cliente": "string",
        "label": "int",
        "prediction": "double",
        "purchase_probability": "double",
    },
)

LEADERBOARD = Table(
    "ml",
    "model_leaderboard",
    {
        "run_id": "bigint",
        "model_name": "string",
        "n_features": "int",
        "auc": "double",
        "accuracy": "double",
        "is_best": "boolean",
        "is_current": "boolean",
    },
    key=("run_id", "model_name"),
)

FEEDBACK_LABELS = Table(
    "ml",
    "feedback_labels",
    {
        "run_id": "bigint",
        "sk_cliente": "string",
        "purchases_after": "bigint",
        "revenue_after": TOTAL_TYPE,
        "purchased": "int",
    },
    key=("run_id", "sk_cliente"),
    partition_by="run_id",
)

SCORES = Table(
    "gold",
    "customer_purchase_scores",
    {
        "sk_cliente": "string",
        "nome_completo": "string",
        "label": "int",
        "prediction": "double",
        "purchase_probability": "double",
    },
    key=("sk_cliente",),
)

# Predictions of future purchases. The activity label is omitted because it would be misleading.
FORWARD_SCORES = replace(
    SCORES,
    name="forward_purchase_scores",
    columns={name: dtype for name, dtype in SCORES.columns.items() if name != "label"},
)

RECOMMENDATIONS = Table(
    "gold",
    "new_customer_recommendations",
    {
        "sk_cliente": "string",
        "nome_completo": "string",
        "first_purchase_date": "date",
        "entry_category": "string",
        "arm": "string",
        "posicao": "int",
        "produto": "string",
    },
    key=("sk_cliente", "posicao"),
)

# Tables that analysts query by name.
BUSINESS_TABLES = (
    TRACED_BRONZE,
    FILE_AUDIT,
    RESCUED_VALUES,
    SILVER,
    QUARANTINE,
    LOAD_QUALITY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_LOCATION,
    DIM_DATE,
    FACT,
    MONTHLY_TOTALS,
    DAILY_REVENUE,
    CUSTOMER_ACTIVITY,
    CUSTOMER_FEATURES,
    LATEST_SALES,
    FEATURE_SNAPSHOTS,
    SCORES,
    FORWARD_SCORES,
    RECOMMENDATIONS,
)

"""Data quality reports for the bronze layer, silver layer and star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_date
from starmart.functions.money import TOTAL_TYPE, total
from starmart.operators.expectations import failure_report
from starmart.operators.frames import create_literal_df, union_all
from starmart.operators.narrowing import likely_with_keys
from starmart.plans import silver as cleaning
from starmart.plans.star import FACT_RULES, Dimension, Star
from starmart.sources.scratch import materialize_as_parquet
from starmart.tables import BRONZE, SILVER

LATE_AFTER_DAYS = 1


def expectation_report(bronze: DataFrame) -> DataFrame:
    """Count the rows that fail each silver and fact validation rule."""
    reports = {
        "silver": failure_report(cleaning.checked_rows(bronze), cleaning.SILVER_RULES),
        "fact": failure_report(cleaning.to_silver(bronze), FACT_RULES),
    }
    return union_all(
        report.select(F.lit(layer).alias("layer"), "*")
        for layer, report in reports.items()
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Return null, unusable and exact distinct counts per bronze column. Fail on schema mismatch.

    The table is unpivoted and counted by value, so one scan covers all columns and every
    other metric is computed once per distinct value.
    """
    cells = [
        _cell_struct(name, data_type) for name, data_type in BRONZE.columns.items()
    ]
    value_counts = (
        BRONZE.conform(bronze)
        .select(F.inline(F.array(*cells)))
        .groupBy("column_name", "text", "number", "ticks")
        .agg(F.count("*").alias("copies"))
    )
    zero_counts = create_literal_df(
        bronze.sparkSession,
        {"column_name": "string", "copies": "bigint"},
        [{"column_name": name, "copies": 0} for name in BRONZE.columns],
    )
    is_null = F.expr("text IS NULL AND number IS NULL AND ticks IS NULL")
    is_unusable = (
        (F.trim("text") == "") | F.isnan("number") | (F.abs("number") == float("inf"))
    )
    return (
        union_all([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(is_null, F.col("copies")).otherwise(0)).alias("null_count"),
            F.sum(F.when(is_unusable, F.col("copies")).otherwise(0)).alias(
                "unusable_count"
            ),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def layer_reconciliation(bronze: DataFrame) -> DataFrame:
    """Report monthly bronze row counts by outcome, and revenue missing a customer or location."""
    is_valid = F.col("outcome") == "kept"
    no_customer = F.col("nome_completo").isNull()
    no_location = F.col("continente").isNull()
    month_text = F.regexp_replace(F.col("sale_month").cast("string"), "-01$", "")
    return (
        _with_outcome(bronze)
        .groupBy(F.trunc("data_venda", "month").alias("sale_month"))
        .agg(
            *_row_counts(kept_as="fact_rows"),
            total("receita", where=is_valid).alias("receita_total"),
            total("receita", where=is_valid & no_customer).alias("receita_sem_cliente"),
            total("receita", where=is_valid & no_location).alias(
                "receita_sem_localidade"
            ),
        )
        .withColumn("sale_month", F.coalesce(month_text, F.lit("unknown")))
    )


def load_quality(bronze: DataFrame) -> DataFrame:
    """Count each load's rows by validation outcome. Also supports streaming DataFrames."""
    is_valid = F.col("outcome") == "kept"
    return (
        _with_outcome(bronze)
        .groupBy("ingested_timestamp")
        .agg(
            *_row_counts(kept_as="kept_rows"),
            F.count_if(is_valid & F.col("nome_completo").isNull()).alias(
                "without_customer"
            ),
            F.count_if(is_valid & F.col("continente").isNull()).alias(
                "without_location"
            ),
        )
    )


def find_duplicate_lines(silver: DataFrame) -> DataFrame:
    """Find duplicate lines and the excess revenue they add.

    Duplicates across loads suggest that an export was resent. Most lines are unique, so hashes are
    counted first, and only candidate duplicates are shuffled and compared in full.
    """
    content_cols = [
        column for column in SILVER.columns if column != "ingested_timestamp"
    ]
    hashed = silver.withColumn("line_hash", F.xxhash64(*content_cols))
    duplicate_hashes = materialize_as_parquet(
        hashed.groupBy("line_hash").count().filter("count > 1").select("line_hash")
    )
    return (
        likely_with_keys(hashed, duplicate_hashes)
        .groupBy(content_cols)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("ingested_timestamp").alias("loads"),
        )
        .filter(F.col("copies") > 1)
        .withColumn(
            "surplus_receita",
            (F.col("receita") * (F.col("copies") - 1)).cast(TOTAL_TYPE),
        )
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Report late-arriving lines per month. A month closes on the first day of the next month."""
    load_date = utc_date(F.col("ingested_timestamp"))
    delay_days = F.datediff(load_date, "data_id")
    is_after_close = load_date > F.date_add(F.last_day("data_id"), 1)
    return lines.groupBy("ano", "mes").agg(
        F.count("*").alias("line_count"),
        F.count_if(delay_days > LATE_AFTER_DAYS).alias("late_lines"),
        F.max(delay_days).alias("max_delay_days"),
        total("receita").alias("receita_total"),
        total("receita", where=is_after_close).alias("receita_after_close"),
    )


def check_dimension_members(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Return one row counting a dimension's members, rows with nulls and duplicate keys."""
    return _count_members_per_key(dimension, members).agg(*_member_counts(dimension))


def check_key_constraints(star: Star) -> DataFrame:
    """Report `check_dimension_members` per dimension, plus null, orphan and ambiguous fact keys."""
    reports = []
    for dimension, members in star.dimensions.items():
        fact_counts = star.fact.groupBy(dimension.key).agg(F.count("*").alias("uses"))
        counts = _count_members_per_key(dimension, members).join(
            fact_counts, dimension.key, "full"
        )
        key = F.col(dimension.key)
        member_count = F.col("holders")
        reports.append(
            counts.agg(
                *_member_counts(dimension),
                _sum_where("uses", key.isNull()).alias("fact_null_keys"),
                _sum_where("uses", key.isNotNull() & member_count.isNull()).alias(
                    "fact_orphans"
                ),
                _sum_where("uses", member_count > 1).alias("fact_ambiguous"),
            )
        )
    return union_all(reports)


def _with_outcome(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        cleaning.validation_outcome().alias("outcome"), *cleaning.cleaned_columns()
    )


def _row_counts(kept_as: str) -> list[Column]:
    outcome = F.col("outcome")
    return [
        F.count("*").alias("bronze_rows"),
        F.count_if(outcome == "filtered").alias("filtered_rows"),
        F.count_if(outcome == "rejected").alias("rejected_rows"),
        F.count_if(outcome == "kept").alias(kept_as),
    ]


def _cell_struct(name: str, data_type: str) -> Column:
    field_exprs = {
        "text": "string(NULL)",
        "number": "double(NULL)",
        "ticks": "bigint(NULL)",
    }
    field_exprs |= {
        "string": {"text": name},
        "double": {"number": name},
        "date": {"ticks": f"bigint(unix_date({name}))"},
        "timestamp": {"ticks": f"unix_micros({name})"},
    }[data_type]
    fields = (
        F.expr(expr).alias(field_name) for field_name, expr in field_exprs.items()
    )
    return F.struct(F.lit(name).alias("column_name"), *fields)


def _count_members_per_key(dimension: Dimension, members: DataFrame) -> DataFrame:
    has_null = F.expr(
        " OR ".join(f"{column} IS NULL" for column in dimension.table.columns)
    )
    return members.groupBy(dimension.key).agg(
        F.count("*").alias("holders"), F.count_if(has_null).alias("with_nulls")
    )


def _member_counts(dimension: Dimension) -> list[Column]:
    is_duplicate_key = F.col(dimension.key).isNotNull() & (F.col("holders") > 1)
    return [
        F.lit(dimension.table.name).alias("table_name"),
        F.coalesce(F.sum("holders"), F.lit(0)).alias("member_rows"),
        F.coalesce(F.sum("with_nulls"), F.lit(0)).alias("rows_with_nulls"),
        F.count_if(is_duplicate_key).alias("duplicate_keys"),
    ]


def _sum_where(count_col: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))

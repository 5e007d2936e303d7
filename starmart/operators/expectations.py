"""Row-level data quality rules. Each is a named SQL predicate that must be true for a row to pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]


def combine_rules(rules: Rules) -> str:
    """Combine all rules into one SQL predicate with AND."""
    return " AND ".join(f"({condition})" for condition in rules.values())


def is_violated(condition: str) -> Column:
    """Return a column that is true where the condition is false or null."""
    return F.expr(f"({condition}) IS NOT TRUE")


def drop_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Drop the rows that fail any rule."""
    return df.filter(combine_rules(rules))


def failed_rule_names(rules: Rules) -> Column:
    """Return each row's failed rule names as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(is_violated(rules[name]), name) for name in sorted(rules))
    )


def failure_report(df: DataFrame, rules: Rules) -> DataFrame:
    """Count failures per rule in one pass. A row that fails several rules counts under each."""
    failure_counts = (
        F.count_if(is_violated(condition)).alias(name)
        for name, condition in rules.items()
    )
    return (
        df.agg(F.count("*").alias("checked_rows"), *failure_counts)
        .unpivot("checked_rows", list(rules), "rule_name", "failed_rows")
        .select("rule_name", "failed_rows", "checked_rows")
    )

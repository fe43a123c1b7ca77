"""Named quality rules: measured without dropping rows, or enforced on request.

A rule is a SQL predicate. A row passes only when the predicate is TRUE; FALSE
and NULL both fail, which agrees with ``DataFrame.filter``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The shipped rule sets, per dataset: rule name -> SQL predicate.
RETAIL_RULES: dict[str, dict[str, str]] = {
    "transactions": {"valid_quantity": "quantity > 0"},
    "orders": {"valid_order_id": "order_id IS NOT NULL", "valid_quantity": "quantity > 0"},
    "inventory": {"valid_stock": "stock_level >= 0"},
    "customers": {"valid_email": "email LIKE '%@%'"},
}


def passes(rule: str) -> Column:
    """TRUE when the predicate holds, FALSE when it is false or NULL."""
    return F.coalesce(F.expr(rule), F.lit(False))


def rule_counts(rules: dict[str, str]) -> list[Column]:
    """Aggregate expressions counting passes and failures of each rule."""
    cols = []
    for name, rule in rules.items():
        cols.append(F.count_if(passes(rule)).alias(f"{name}__passed"))
        cols.append(F.count_if(~passes(rule)).alias(f"{name}__failed"))
    return cols


def expect_metrics(df: DataFrame, dataset: str, rules: dict[str, str]) -> DataFrame:
    """Report ``dataset, rule, passed, failed`` for every rule, in one pass over ``df``."""
    if not rules:
        return df.sparkSession.createDataFrame(
            [], "dataset string, rule string, passed bigint, failed bigint")
    counts = df.agg(*rule_counts(rules))
    entries = [F.struct(F.lit(dataset).alias("dataset"), F.lit(name).alias("rule"),
                        F.col(f"{name}__passed").alias("passed"),
                        F.col(f"{name}__failed").alias("failed"))
               for name in rules]
    return counts.select(F.inline(F.array(*entries)))


def expect_filter(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Keep the rows that satisfy every rule."""
    for rule in rules.values():
        df = df.filter(passes(rule))
    return df


def failed_rules(rules: dict[str, str]) -> Column:
    """Ascending array of the names of the rules a row fails."""
    flags = [F.when(~passes(rule), F.lit(name)) for name, rule in sorted(rules.items())]
    return F.array_compact(F.array(*flags))


def quarantine(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Rows failing at least one rule, with ``failed_rules`` naming them."""
    return (df.withColumn("failed_rules", failed_rules(rules))
              .filter(F.size("failed_rules") > 0))

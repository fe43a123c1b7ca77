"""Sales channels, the unified daily fact and per-line profit measures."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Ordinary amounts are summed as decimals, so that sums do not depend on the order in which
# rows meet, equal revenues tie exactly and rankings are stable.
MONEY = DecimalType(25, 10)


def partial_sum(amount: Column) -> Column:
    """Sum of amounts as a struct that :func:`total_sum` adds up further.

    What a decimal cannot hold, of amounts from 1e15 on or below 1e-10, is summed beside it
    as a double. NULLs are skipped; NULL if there is nothing else.
    """
    amount = amount.cast("double")
    exact = amount.try_cast(MONEY)
    rest = amount - F.coalesce(exact.cast("double"), F.lit(0.0))
    rest = F.when(F.abs(rest) < F.abs(amount) * 1e-9, F.lit(0.0)).otherwise(rest)
    return F.struct(F.sum(exact).alias("exact"), F.sum(rest).alias("rest"))


def total_sum(partial: Column) -> Column:
    """The sum of partial sums as a double; NULL if all are."""
    return (F.coalesce(F.sum(partial["exact"]).cast("double"), F.lit(0.0))
            + F.sum(partial["rest"]))


def money_sum(amount: Column) -> Column:
    """Sum of amounts as a double, exact for ordinary ones."""
    total = partial_sum(amount)
    return F.coalesce(total["exact"].cast("double"), F.lit(0.0)) + total["rest"]


def revenue(quantity: str = "quantity", price: str = "unit_price") -> Column:
    return F.col(quantity) * F.col(price)


def revenue_sum(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Sum of line revenue (NULLs skipped, NULL if all are NULL)."""
    return money_sum(revenue(quantity, price))


SALES_LINE_COLUMNS = ["channel", "sales_date", "store_id", "product_id", "customer_id",
                      "quantity", "unit_price", "revenue", "transaction_id",
                      "msg_partition", "msg_offset"]


def pos_channel(silver_transactions: DataFrame, price_col: str = "product_price") -> DataFrame:
    """POS lines as sales lines. Without a price column the unit price is 0.0
    (a warning says so: revenue of such lines is then zero)."""
    if price_col in silver_transactions.columns:
        price = F.col(price_col)
    else:
        warnings.warn(f"POS lines have no {price_col!r} column; unit price set to 0.0", stacklevel=2)
        price = F.lit(0.0)
    return silver_transactions.select(
        F.lit("pos").alias("channel"), F.col("transaction_date").alias("sales_date"),
        "store_id", "product_id", "customer_id", "quantity",
        price.cast("double").alias("unit_price"), "transaction_id",
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit(None).cast("long").alias("msg_offset"))


def order_channel(silver_orders: DataFrame) -> DataFrame:
    """Topic orders as sales lines; each record is its own purchase."""
    return silver_orders.select(
        F.lit("order").alias("channel"), F.col("transaction_date").alias("sales_date"),
        "store_id", "product_id", "customer_id", "quantity",
        F.col("unit_price").cast("double").alias("unit_price"),
        F.lit(None).cast("string").alias("transaction_id"), "msg_partition", "msg_offset")


def union_channels(*channels: DataFrame) -> DataFrame:
    """Bag union by column name; missing columns are NULL, duplicates kept."""
    out = channels[0]
    for other in channels[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    out = out.withColumn("revenue", F.col("quantity") * F.col("unit_price"))
    ordered = [c for c in SALES_LINE_COLUMNS if c in out.columns]
    return out.select(*ordered, *[c for c in out.columns if c not in ordered])


def aggregate_fact(lines: DataFrame, date_col: str = "sales_date") -> DataFrame:
    """Per (date, store, product): summed quantity and revenue, and the line count.

    Sums skip NULLs (NULL when all are NULL); the count includes every line.
    A partial aggregate runs before the single shuffle on the grain.
    """
    return (lines.groupBy(F.col(date_col).alias("transaction_date"), "store_id", "product_id")
            .agg(F.sum("quantity").cast("long").alias("total_quantity_sold"),
                 revenue_sum().alias("total_revenue"),
                 F.count(F.lit(1)).alias("transaction_count")))


def line_metrics(lines: DataFrame, price_col: str = "price",
                 cost_col: str = "unit_cost") -> DataFrame:
    """Positive-quantity lines with revenue, cost, profit and margin percent.

    The margin is ``profit / revenue * 100`` when revenue is above zero, else 0.0
    (also for NULL revenue). Nothing is rounded.
    """
    revenue = F.col("quantity") * F.col(price_col)
    cost = F.col("quantity") * F.col(cost_col)
    return (lines.filter(F.col("quantity") > 0)
            .withColumns({"total_revenue": revenue, "total_cost": cost})
            .withColumn("profit", F.col("total_revenue") - F.col("total_cost"))
            .withColumn("profit_margin_pct",
                        F.when(F.col("total_revenue") > 0,
                               F.col("profit") / F.col("total_revenue") * 100)
                         .otherwise(F.lit(0.0))))


def flat_rate_profit(lines: DataFrame, price_col: str = "price", rate: float = 0.40) -> DataFrame:
    """Positive-quantity lines with ``revenue = quantity * price`` and ``profit = rate * revenue``."""
    return (lines.filter(F.col("quantity") > 0)
            .withColumn("revenue", F.col("quantity") * F.col(price_col))
            .withColumn("profit", F.lit(rate) * F.col("revenue")))


def sales_by_store(metrics: DataFrame) -> DataFrame:
    """Per store: gross revenue and total profit (NULL store is its own group)."""
    return metrics.groupBy("store_id").agg(F.sum("total_revenue").alias("gross_revenue"),
                                           F.sum("profit").alias("total_profit"))

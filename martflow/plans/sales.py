"""Sales analytics over the unified sales lines (both channels, repeats kept)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.parsing import flexible_date, month_start
from martflow.operators.keyed import top_k_per_group
from martflow.operators.messages import encode_json
from martflow.operators.sales import flat_rate_profit as flat_rate
from martflow.operators.sales import (line_metrics, partial_sum, revenue as line_revenue, revenue_sum,
                                      total_sum)
from martflow.operators.sales import sales_by_store as store_totals
from martflow.functions.schemas import ORDER_COLUMNS
from martflow.plans.layers import sales_lines, silver_calendar, silver_orders
from martflow.plans.reports import catalog_prices
from martflow.sources.tables import read_table


def _revenue_total() -> F.Column:
    """Exact sum of line revenue skipping NULLs, 0 when there is nothing to add."""
    return F.coalesce(revenue_sum(), F.lit(0.0))


def daily_sales_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Per day and channel: quantity, revenue and line count (NULL date its own group)."""
    return (sales_lines(spark, base).groupBy("sales_date", "channel")
            .agg(F.sum("quantity").cast("long").alias("quantity"),
                 revenue_sum().alias("revenue"),
                 F.count(F.lit(1)).alias("line_count")))


def sales_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Positive-quantity POS lines with revenue, cost (catalog cost), profit and margin."""
    pos = read_table(spark, base, "pos_lines").filter(F.col("quantity") > 0)
    costs = catalog_prices(spark, base).select("product_id", F.col("product_cost").alias("unit_cost"))
    lines = (pos.join(costs, "product_id", "left")
             .select("transaction_id", "line_no", "store_id", "product_id", "quantity",
                     F.col("product_price").alias("price"), "unit_cost"))
    return line_metrics(lines, "price", "unit_cost")


def flat_rate_profit(spark: SparkSession, base: str, rate: float = 0.40) -> DataFrame:
    """Positive-quantity POS lines with revenue and a flat share of it as profit."""
    pos = read_table(spark, base, "pos_lines").select(
        "transaction_id", "line_no", "store_id", "quantity", F.col("product_price").alias("price"))
    return flat_rate(pos, "price", rate)


def sales_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Per store: gross revenue and total profit of the line metrics."""
    return store_totals(sales_metrics(spark, base))


def republish_orders_json(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed orders as keyed JSON messages (NULL fields omitted)."""
    return encode_json(silver_orders(spark, base), "order_id", ORDER_COLUMNS)


def _units(lines: DataFrame, keys: list) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0))
        .cast("long").alias("sold_units"))


def _returns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "return_lines").withColumn(
        "return_date", flexible_date("return_date"))


def net_sales_after_returns(spark: SparkSession, base: str) -> DataFrame:
    """Monthly units sold (positive quantities) minus units returned, per store and product."""
    keys = ["month", "store_id", "product_id"]
    lines = (sales_lines(spark, base).withColumn("month", month_start("sales_date"))
             .dropna(subset=keys))
    sold = _units(lines, keys)
    returned = (_returns(spark, base).withColumn("month", month_start("return_date"))
                .dropna(subset=keys).groupBy(*keys)
                .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("returned_units")))
    both = sold.join(returned, keys, "full_outer").fillna(0, ["sold_units", "returned_units"])
    return both.withColumn("net_units", F.col("sold_units") - F.col("returned_units"))


def return_rate_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Share of sold units returned per product over the whole period.

    Rows count as in the monthly net sales (store and product known) except
    that no date is needed.
    """
    known = F.col("product_id").isNotNull() & F.col("store_id").isNotNull()
    lines = sales_lines(spark, base).filter(known)
    sold = _units(lines, ["product_id"]).filter(F.col("sold_units") > 0)
    returned = (_returns(spark, base).filter(known)
                .groupBy("product_id")
                .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("returned_units")))
    out = sold.join(returned, "product_id", "left").fillna(0, ["returned_units"])
    return out.withColumn("return_rate", F.col("returned_units") / F.col("sold_units"))


def _product_month_revenue(spark: SparkSession, base: str) -> DataFrame:
    lines = sales_lines(spark, base).filter(
        F.col("sales_date").isNotNull() & F.col("product_id").isNotNull())
    return (lines.groupBy(month_start("sales_date").alias("month"), "product_id")
            .agg(_revenue_total().alias("revenue")))


def top_products_by_month(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per month (ties to the smaller id).

    Lines are aggregated to one row per (month, product) first, so a month's
    ranking window holds at most one row per product, however many lines the
    month has.
    """
    ranked = top_k_per_group(_product_month_revenue(spark, base), ["month"],
                             [F.desc("revenue"), F.asc("product_id")], k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "product_id", "revenue")


def store_regions(spark: SparkSession, base: str) -> DataFrame:
    """Per store id: region (trimmed, upper-cased, first in text order; else UNKNOWN) and country."""
    stores = read_table(spark, base, "store_master")
    norm = F.coalesce(F.upper(F.trim("store_region")), F.lit("UNKNOWN"))
    chosen = stores.groupBy("store_id").agg(F.min(F.struct(norm.alias("region"),
                                                           F.col("country"))).alias("s"))
    return chosen.select("store_id", F.col("s.region").alias("region"),
                         F.coalesce(F.col("s.country"), F.lit("UNKNOWN")).alias("country"))


def store_rank_in_region(spark: SparkSession, base: str) -> DataFrame:
    """Stores ranked by yearly revenue within their region (competition ranking)."""
    lines = sales_lines(spark, base).filter(
        F.col("sales_date").isNotNull() & F.col("store_id").isNotNull())
    per_store = (lines.groupBy(F.year("sales_date").alias("year"), "store_id")
                 .agg(_revenue_total().alias("revenue")))
    regions = store_regions(spark, base).select("store_id", "region")
    joined = (per_store.join(regions, "store_id", "left")
              .withColumn("region", F.coalesce("region", F.lit("UNKNOWN"))))
    w = Window.partitionBy("year", "region").orderBy(F.desc("revenue"))
    return joined.select("year", "region", "store_id", "revenue",
                         F.rank().over(w).cast("int").alias("rank"))


def revenue_rollup_region(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and lines rolled up region > country > store, with a grand total.

    Lines are reduced to one row per store first; the rollup then runs on
    that small table. Lines without a store count only in the grand total.
    """
    per_store = (sales_lines(spark, base).groupBy("store_id")
                 .agg(partial_sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines")))
    regions = store_regions(spark, base)
    known = (per_store.filter(F.col("store_id").isNotNull()).join(regions, "store_id", "left")
             .withColumns({"region": F.coalesce("region", F.lit("UNKNOWN")),
                           "country": F.coalesce("country", F.lit("UNKNOWN"))}))
    total_revenue = F.coalesce(total_sum(F.col("revenue")), F.lit(0.0))
    rolled = (known.rollup("region", "country", "store_id")
              .agg(total_revenue.alias("revenue"), F.sum("lines").cast("long").alias("lines"),
                   F.grouping_id().alias("gid"))
              .filter(F.col("gid") != 7))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).otherwise(1)).cast("int")
    detail = rolled.select(level.alias("level"), "region", "country", "store_id", "revenue", "lines")
    total = per_store.agg(total_revenue.alias("revenue"),
                          F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines")) \
        .select(F.lit(0).alias("level"), F.lit(None).cast("string").alias("region"),
                F.lit(None).cast("string").alias("country"),
                F.lit(None).cast("long").alias("store_id"), "revenue", "lines")
    return detail.unionByName(total)


def _store_month_revenue(spark: SparkSession, base: str) -> DataFrame:
    lines = sales_lines(spark, base).filter(
        F.col("sales_date").isNotNull() & F.col("store_id").isNotNull())
    return (lines.groupBy("store_id", month_start("sales_date").alias("month"))
            .agg(_revenue_total().alias("revenue")))


def store_month_growth(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month revenue growth per store (previous calendar month only)."""
    w = Window.partitionBy("store_id").orderBy("month")
    prev = F.lag(F.struct("month", "revenue")).over(w)
    out = _store_month_revenue(spark, base).withColumn("_prev", prev)
    prev_rev = F.when(F.col("_prev.month") == F.add_months("month", -1), F.col("_prev.revenue"))
    out = out.withColumn("prev_revenue", prev_rev)
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue") * 100)
    return out.select("store_id", "month", "revenue", "prev_revenue", growth.alias("growth_pct"))


def store_day_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per (store_id, sales_date) for lines with both."""
    lines = sales_lines(spark, base).filter(
        F.col("sales_date").isNotNull() & F.col("store_id").isNotNull())
    return lines.groupBy("store_id", "sales_date").agg(_revenue_total().alias("day_revenue"))


def store_running_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue and running year-to-date revenue per store."""
    w = (Window.partitionBy("store_id", F.year("sales_date")).orderBy("sales_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return store_day_revenue(spark, base).withColumn("ytd_revenue", F.sum("day_revenue").over(w))


def revenue_anomaly_days(spark: SparkSession, base: str, sigmas: float = 3.0) -> DataFrame:
    """Store days whose revenue is more than ``sigmas`` population deviations from the store mean."""
    days = store_day_revenue(spark, base)
    w = Window.partitionBy("store_id")
    scored = days.withColumns({"mean_revenue": F.avg("day_revenue").over(w),
                               "_std": F.stddev_pop("day_revenue").over(w)})
    dev = F.col("day_revenue") - F.col("mean_revenue")
    return (scored.filter((F.col("_std") > 0) & (F.abs(dev) > sigmas * F.col("_std")))
            .select("store_id", "sales_date", "day_revenue", "mean_revenue",
                    (dev / F.col("_std")).alias("z")))


def product_abc_classes(spark: SparkSession, base: str) -> DataFrame:
    """ABC classes of products per store by cumulative revenue share (A <= 80%, B <= 95%)."""
    lines = sales_lines(spark, base).filter(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    per = (lines.groupBy("store_id", "product_id").agg(_revenue_total().alias("revenue"))
           .filter(F.col("revenue") > 0))
    ordered = Window.partitionBy("store_id").orderBy(F.desc("revenue"), F.asc("product_id"))
    running = F.sum("revenue").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("revenue").over(Window.partitionBy("store_id"))
    out = per.withColumn("cum_share", running / total)
    cls = F.when(F.col("cum_share") <= 0.8, "A").when(F.col("cum_share") <= 0.95, "B").otherwise("C")
    return out.withColumn("abc_class", cls)


def store_dark_days(spark: SparkSession, base: str) -> DataFrame:
    """Per store: calendar days, days without any sale, and the first such day.

    Calendar days get an ordinal; for each store the ordinals of its selling
    days are ranked, and the first gap in that ranking is the first dark day.
    No store-by-day grid is materialised.
    """
    calendar = silver_calendar(spark, base).select("date").dropna().distinct()
    indexed = calendar.withColumn("k", F.row_number().over(Window.orderBy("date")) - 1)
    # Calendar days are one row per date: a bounded dimension, ranked in one task.
    # Its size is a single number, taken once.
    n_days = calendar.count()
    stores = read_table(spark, base, "store_master").select("store_id").distinct()
    sold = (sales_lines(spark, base).select("store_id", F.col("sales_date").alias("date"))
            .dropna().distinct()
            .join(indexed, "date"))
    w = Window.partitionBy("store_id").orderBy("k")
    ranked = sold.withColumn("j", F.row_number().over(w) - 1)
    per_store = ranked.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("selling_days"),
        F.min(F.when(F.col("k") > F.col("j"), F.col("j"))).alias("gap"))
    out = (stores.join(per_store, "store_id", "left")
           .withColumn("calendar_days", F.lit(n_days).cast("long"))
           .withColumn("selling_days", F.coalesce("selling_days", F.lit(0)))
           .withColumn("first_k", F.coalesce("gap", "selling_days")))
    out = out.withColumn("first_k", F.when(F.col("first_k") < F.col("calendar_days"), F.col("first_k")))
    out = out.join(indexed.select(F.col("k").alias("first_k"), F.col("date").alias("first_dark")),
                   "first_k", "left")
    return out.select("store_id", "calendar_days",
                      (F.col("calendar_days") - F.col("selling_days")).cast("long").alias("dark_days"),
                      "first_dark")

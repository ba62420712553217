"""Demand and revenue reports over the canonical sales frame.

Each report is one ``groupBy().agg()`` that Spark plans as a partial
aggregation before the shuffle, so a hot key (one product on a tenth of all
lines, one huge catering order) is combined on the map side and never
gathers its rows in one task.  Shares over a grand total are taken over the
grouped rows, so the lines are read once.

Sums treat null quantities and prices as nothing; a group whose values are
all null reports 0 units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenflow.functions.calendar import month_abbreviation, weekday_name


def _units(c: str = "quantity") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _pct(part: Column, total: Column, places: int) -> Column:
    """``100 * part / total`` rounded half up; null when the total is 0 or null."""
    return F.round(F.try_divide(part.cast("decimal(38,2)") * 100, total), places).cast("double")


def _with_grand_totals(groups: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Attach the grand total of each measure as ``<measure>_total`` to every group row.

    The total is a window over the already aggregated groups, whose count is
    the number of distinct dimension values (a few dozen), so the input lines
    are scanned once; a subquery or join on the totals would aggregate the
    lines a second time.
    """
    everything = Window.partitionBy()
    return groups.select("*", *[F.sum(m).over(everything).alias(f"{m}_total") for m in measures])


def sales_totals(sales: DataFrame) -> DataFrame:
    """Grand totals of units and revenue over every line, bad dates included."""
    return sales.agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("total_price").cast("decimal(28,2)").alias("revenue"),
    )


def revenue_share(sales: DataFrame, dims: Sequence[str] = ("category", "size")) -> DataFrame:
    """Revenue and units per group with each one's share of the grand total.

    Sorted by revenue, then units, descending; the group keys break ties.
    """
    dims = list(dims)
    groups = sales.groupBy(*dims).agg(
        F.coalesce(F.sum("total_price"), F.lit(0)).alias("rev"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("qty")
    )
    joined = _with_grand_totals(groups, ["rev", "qty"])
    return joined.select(
        *dims,
        F.col("rev").cast("double").alias("revenue"),
        _pct(F.col("rev"), F.col("rev_total"), 2).alias("revenue_pct"),
        F.col("qty").cast("bigint").alias("quantity"),
        _pct(F.col("qty"), F.col("qty_total"), 2).alias("quantity_pct"),
    ).orderBy(
        F.desc_nulls_last("revenue"),
        F.desc_nulls_last("quantity"),
        *[F.asc_nulls_last(d) for d in dims],
    )


def demand_by(sales: DataFrame, keys: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Units sold per group of ``keys``; rows with a null in ``required`` are dropped."""
    kept = sales
    for c in required:
        kept = kept.where(F.col(c).isNotNull())
    return kept.groupBy(*keys).agg(_units().alias("quantity"))


def weekday_hour_demand(sales: DataFrame) -> DataFrame:
    """Units by weekday (1 = Sunday) and hour of day, with weekday names."""
    g = demand_by(sales, ["day_of_week", "hour"], required=["order_ts"])
    return g.select(
        "day_of_week", weekday_name(F.col("day_of_week")).alias("weekday_name"), "hour", "quantity"
    ).orderBy("day_of_week", "hour")


def daily_demand(sales: DataFrame) -> DataFrame:
    """Units per calendar day; a bad time does not drop the row."""
    return demand_by(sales, ["order_day"], required=["order_day"]).orderBy("order_day")


def monthly_revenue_by_year(sales: DataFrame) -> DataFrame:
    """Units and revenue per month of each year, from the order day alone."""
    return (
        sales.where(F.col("order_day").isNotNull())
        .groupBy(F.year("order_day").alias("year"), F.month("order_day").alias("month"))
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        )
        .orderBy("year", "month")
    )


def price_mismatches(lines: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Raw order lines whose total price is more than ``tolerance`` off quantity times unit price.

    The amounts count as the decimal numbers they print as.  Where these have more than
    ten digits before or nine after the point, the difference is computed in floating point.
    Lines on which one of them is null or not finite aren't checked.
    """
    columns = [F.col(c) for c in ("total_price", "quantity", "unit_price")]
    exact = [c.cast("string").try_cast("decimal(19,9)") for c in columns]
    fits = [d.cast("double") == c for d, c in zip(exact, columns)]
    finite = [~F.isnan(c) & (F.abs(c) < float("inf")) for c in columns]
    difference = exact[0] - exact[1] * exact[2]
    floating = columns[0] - columns[1] * columns[2]
    off = F.when(fits[0] & fits[1] & fits[2], F.abs(difference) > F.lit(tolerance).cast("decimal(19,9)")).otherwise(F.abs(floating) > float(tolerance))
    return lines.where(finite[0] & finite[1] & finite[2] & off).select(
        "pizza_id",
        "order_id",
        "quantity",
        "unit_price",
        "total_price",
        F.when(fits[0] & fits[1] & fits[2], difference.cast("double")).otherwise(floating).alias("difference"),
    )


def monthly_demand(sales: DataFrame) -> DataFrame:
    """Units per month number with all years pooled, from the order day alone."""
    g = (
        sales.where(F.col("order_day").isNotNull())
        .groupBy(F.month("order_day").alias("month"))
        .agg(_units().alias("quantity"))
    )
    return g.select("month", month_abbreviation(F.col("month")).alias("month_name"), "quantity").orderBy(
        "month"
    )


def hour_dimension_demand(sales: DataFrame, dim: str) -> DataFrame:
    """Units by ``dim`` and hour of day, from the time alone; a bad date does not drop the row."""
    return (
        demand_by(sales, [dim, "hour"], required=["hour", dim])
        .select(dim, "hour", "quantity")
        .orderBy(dim, "hour")
    )


def month_size_demand(sales: DataFrame) -> DataFrame:
    """Units per month number and size, rows with a parsed timestamp only; null size last."""
    g = demand_by(sales, ["month", "size"], required=["order_ts"])
    return g.select(
        "month", month_abbreviation(F.col("month")).alias("month_name"), "size", "quantity"
    ).orderBy("month", F.asc_nulls_last("size"))


# Size labels of the size-mix report and the label of the merged large sizes.
MIX_SIZES = ["S", "M", "L"]
LARGE_SIZES = ["XL", "XXL"]
LARGE_LABEL = "XL + XXL"


def size_mix_share(sales: DataFrame) -> DataFrame:
    """Units for S, M, L and a merged ``XL + XXL`` bucket, with shares of the kept buckets."""
    bucket = F.when(F.col("size").isin(LARGE_SIZES), F.lit(LARGE_LABEL)).when(
        F.col("size").isin(MIX_SIZES), F.col("size")
    )
    groups = (
        sales.select(bucket.alias("size"), "quantity")
        .where(F.col("size").isNotNull())
        .groupBy("size")
        .agg(_units().alias("quantity"))
    )
    joined = _with_grand_totals(groups, ["quantity"])
    return joined.select(
        "size", "quantity", _pct(F.col("quantity"), F.col("quantity_total"), 1).alias("share_pct")
    ).orderBy("size")


def size_demand_with_subtotal(sales: DataFrame) -> DataFrame:
    """Units per size as given, plus an appended ``XL + XXL`` subtotal row.

    The subtotal row always exists; its quantity is null when neither large
    size occurs.  A source value equal to the label stays a separate row.
    """
    groups = sales.groupBy("size").agg(_units().alias("quantity"))
    rows = groups.select("size", F.lit(False).alias("is_subtotal"), "quantity")
    subtotal = groups.agg(
        F.sum(F.when(F.col("size").isin(LARGE_SIZES), F.col("quantity"))).cast("bigint").alias("quantity")
    ).select(F.lit(LARGE_LABEL).alias("size"), F.lit(True).alias("is_subtotal"), "quantity")
    return rows.unionByName(subtotal)


def category_line_share_for_size(sales: DataFrame, size: str = "S") -> DataFrame:
    """Order-line count per category among lines of one size, with shares."""
    groups = (
        sales.where(F.col("size") == F.lit(size))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    joined = _with_grand_totals(groups, ["lines"])
    return joined.select(
        "category", "lines", _pct(F.col("lines"), F.col("lines_total"), 1).alias("share_pct")
    ).orderBy(F.desc("lines"), F.asc_nulls_last("category"))


def category_line_share_by_size(sales: DataFrame) -> DataFrame:
    """Order-line count per (size, category) with each category's share of its size."""
    groups = sales.groupBy("size", "category").agg(F.count(F.lit(1)).alias("lines"))
    per_size = Window.partitionBy("size")
    return groups.select(
        "size",
        "category",
        "lines",
        _pct(F.col("lines"), F.sum("lines").over(per_size), 1).alias("share_pct"),
    ).orderBy(F.asc_nulls_last("size"), F.desc("lines"), F.asc_nulls_last("category"))


def token_demand(
    sales: DataFrame,
    column: str = "ingredients",
    separator: str = ", ",
    threshold: float = 0,
    name: str = "ingredient",
) -> DataFrame:
    """Units per token of a delimited text column, for tokens strictly above ``threshold``.

    The separator is matched exactly; tokens are not trimmed or de-duplicated,
    and each token gets the line's full units.  Null lists give no tokens.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in separator)
    tokens = sales.where(F.col(column).isNotNull()).select(
        F.explode(F.split(F.col(column), pattern, -1)).alias(name), "quantity"
    )
    return (
        tokens.groupBy(name)
        .agg(_units().alias("quantity"))
        .where(F.col("quantity") > F.lit(threshold))
        .orderBy(F.desc("quantity"), F.asc(name))
    )


def basket_sizes(lines: DataFrame, order_key: str = "order_id", line_key: str = "pizza_id") -> DataFrame:
    """Orders per basket size: for each count of distinct lines in an order, the orders and their units.

    Lines are first made unique by ``line_key`` (re-exported copies count once);
    the per-order aggregate shuffles on the order id, and the second one only
    sees one row per order.
    """
    per_order = (
        lines.dropDuplicates([line_key])
        .groupBy(order_key)
        .agg(F.count(F.lit(1)).alias("lines"), _units().alias("units"))
    )
    return (
        per_order.groupBy("lines")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("quantity"))
        .orderBy("lines")
    )


def pair_affinity(lines: DataFrame, order: str = "order_id", product: str = "pizza_name_id") -> DataFrame:
    """How often two products share an order, against how often chance would bring them together.

    Orders with the same products are counted before their pairs are formed, so a usual
    combination is paired once, however many orders have it.  An order can't
    have more pairs than its different products allow; copies of lines change nothing.
    """
    baskets = (
        lines.where(F.col(product).isNotNull())
        .select(order, product)
        .distinct()
        .groupBy(order)
        .agg(F.sort_array(F.collect_list(product)).alias("products"))
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    placed = baskets.select("products", "orders", F.posexplode("products").alias("at", "product_a"))
    alone = placed.groupBy("product_a").agg(F.sum("orders").alias("with_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = placed.select("product_a", F.explode(later).alias("product_b"), "orders").groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders"))
    total = baskets.agg(F.sum("orders").alias("n")).scalar()
    with_b = alone.toDF("product_b", "with_b")
    counted = pairs.join(alone, "product_a").join(with_b, "product_b").withColumn("n", total)
    return counted.select(
        "product_a",
        "product_b",
        "orders",
        (F.col("orders") / F.col("n")).alias("support"),
        (F.col("orders") / F.col("with_a")).alias("confidence_a_b"),
        (F.col("orders") / F.col("with_b")).alias("confidence_b_a"),
        (F.col("orders") * F.col("n").cast("double") / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
    )


def demand_trends(sales: DataFrame, product: str = "pizza_name_id") -> DataFrame:
    """Daily units of every product, split into trend, weekly pattern and rest.

    The trend is the mean of the seven days around a day.  The weekly pattern is how far the product's
    weekdays lie from it on average, and adds up to 0 over a week.  Days
    without a sale count as 0.  A product's rows are as many as the calendar has days.
    """
    dated = sales.where(F.col("order_day").isNotNull())
    first, last = (dated.agg(f("order_day").alias("d")).scalar() for f in (F.min, F.max))
    sold = dated.where(F.col(product).isNotNull()).groupBy(product, "order_day").agg(_units().alias("sold"))
    days = sold.select(product).distinct().withColumns({"first": first, "last": last})
    calendar = days.select(product, "first", "last", F.explode(F.sequence("first", "last")).alias("order_day"))
    each = calendar.join(sold, [product, "order_day"], "left").withColumn("quantity", F.coalesce("sold", F.lit(0)).cast("bigint"))
    whole = Window.partitionBy(product)
    inside = (F.date_diff("order_day", "first") >= 3) & (F.date_diff("last", "order_day") >= 3)
    trend = F.when(inside, F.avg("quantity").over(whole.orderBy("order_day").rowsBetween(-3, 3)))
    off = F.avg(F.col("quantity") - F.col("trend")).over(Window.partitionBy(product, F.dayofweek("order_day")))
    one_week = F.avg(F.when(F.date_diff("order_day", "first") < 7, F.col("off"))).over(whole)
    split = each.withColumn("trend", trend).withColumn("off", off).withColumn("level", one_week)
    weekly = F.when(F.date_diff("last", "first") >= 12, F.col("off") - F.col("level"))
    return split.withColumn("weekly", weekly).select(
        product,
        "order_day",
        "quantity",
        F.round("trend", 6).alias("trend"),
        F.round("weekly", 6).alias("weekly"),
        F.round(F.col("quantity") - F.col("trend") - F.col("weekly"), 6).alias("rest"),
    )

"""Raw order lines to the canonical sales frame, its quarantine and de-duplication.

The canonical frame is what every report and the feature job read:

``pizza_id, order_id, pizza_name_id, order_day, order_ts, day_of_week,
month, hour, size, category, ingredients, quantity, total_price``

Dates are read day first (``d/M/yyyy`` or ``d-M-yyyy``); times as
``H:mm:ss`` or the time part of a full date-time.  A row whose date or
time cannot be read keeps its other values with null time parts, so
reports that need only the date or only the hour can still count it.
Everything is a projection: no shuffle, and filters on the output are
pushed below it to the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenflow.functions.parsing import (
    ISO_DATE,
    combine_day_and_time,
    parse_day_first_date,
    round_cents,
    round_units,
    strip_space,
    time_of_day,
    time_of_day_text,
)
from ovenflow.modeling.util import broadcast_if_small

CANONICAL_COLUMNS = [
    "pizza_id",
    "order_id",
    "pizza_name_id",
    "order_day",
    "order_ts",
    "day_of_week",
    "month",
    "hour",
    "size",
    "category",
    "ingredients",
    "quantity",
    "total_price",
]


def parse_order_lines(raw: DataFrame, parse_once: bool = False) -> DataFrame:
    """Type and parse raw order lines; one output row per input row.

    Quantity is rounded half away from zero to whole units and money to
    cents.  Size, category and ingredients are kept exactly as given.
    ``hour`` comes from the time alone, so it survives a bad date;
    ``day_of_week`` (1 = Sunday) and ``month`` need the full timestamp.

    A filter on a parsed column is pushed below this projection, so the
    filter and the projection would each parse the text.  ``parse_once``
    routes the date and time parse through a generator, which filters do not
    cross, so both read one parse; use it for rows filtered on ``order_ts``.
    The generator is kept even when no parsed column is read, so leave it off
    for reports that only sum units or revenue.
    """
    day = parse_day_first_date("order_date").alias("order_day")
    time = time_of_day("order_time").alias("_t")
    parsed = [F.inline(F.array(F.struct(day, time)))] if parse_once else [day, time]
    staged = raw.select(
        "pizza_id",
        "order_id",
        "pizza_name_id",
        *parsed,
        F.col("pizza_size").alias("size"),
        F.col("pizza_category").alias("category"),
        F.col("pizza_ingredients").alias("ingredients"),
        round_units("quantity").alias("quantity"),
        round_cents("total_price").alias("total_price"),
    )
    ts = combine_day_and_time(F.col("order_day"), F.col("_t"))
    return staged.select(
        "pizza_id",
        "order_id",
        "pizza_name_id",
        "order_day",
        ts.alias("order_ts"),
        F.dayofweek(ts).alias("day_of_week"),
        F.month(ts).alias("month"),
        F.hour("_t").alias("hour"),
        "size",
        "category",
        "ingredients",
        "quantity",
        "total_price",
    )


def quarantine_order_lines(raw: DataFrame) -> DataFrame:
    """Order lines whose date and time cannot form an order timestamp, with the reason.

    ``reason`` is ``date``, ``time`` or ``both``.  Together with the rows that
    keep a timestamp this covers every input row exactly once.
    """
    bad_day = parse_day_first_date("order_date").isNull()
    bad_time = time_of_day_text("order_time").isNull()
    reason = (
        F.when(bad_day & bad_time, "both").when(bad_day, "date").when(bad_time, "time")
    )
    return raw.select(
        "pizza_id", "order_id", "order_date", "order_time", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


SIZES = ["S", "M", "L", "XL", "XXL"]
CATEGORIES = ["Classic", "Chicken", "Supreme", "Veggie"]


def known_name(text: str, names: list[str]) -> Column:
    """The one of ``names`` that a text equals but for case, accents and outer white space, else null."""
    plain = F.collate(strip_space(text), "UNICODE_CI_AI")
    return F.coalesce(*[F.when(plain == name, F.lit(name)) for name in names])


def usual_names(lines: DataFrame, product: str, columns: dict[str, list[str]]) -> DataFrame:
    """Per product the name found most often in each column; the one listed first wins a tie."""
    counts = [F.count_if(F.col(c) == name).alias(f"{c}_{i}") for c, names in columns.items() for i, name in enumerate(names)]
    counted = lines.where(F.col(product).isNotNull()).groupBy(product).agg(*counts)

    def usual(column: str, names: list[str]) -> Column:
        found = F.array_max(F.array(*[F.struct(F.col(f"{column}_{i}").alias("n"), F.lit(-i), F.lit(name).alias("name")) for i, name in enumerate(names)]))
        return F.when(found["n"] > 0, found["name"]).alias(f"usual_{column}")

    return counted.select(product, *[usual(c, names) for c, names in columns.items()])


def repair_order_lines(raw: DataFrame) -> DataFrame:
    """One mended row per line id, with ``repaired`` where it differs from ``parse_order_lines``.

    Dates may also be written ``yyyy-MM-dd``.  Sizes and categories are matched
    without regard to case, accents and outer white space; where none fits, the product's
    most frequent one is taken.  A missing quantity or total price is computed
    from the other one and the unit price, in decimal arithmetic.
    """
    unique = dedupe_order_lines(raw)
    iso = F.when(strip_space("order_date").rlike(ISO_DATE), F.try_to_date(strip_space("order_date"), "yyyy-MM-dd"))
    quantity, unit_price, total = (F.col(c).try_cast("decimal(20,6)") for c in ("quantity", "unit_price", "total_price"))
    given_day, time = parse_day_first_date("order_date"), time_of_day("order_time")
    staged = unique.select(
        "pizza_id",
        "order_id",
        "pizza_name_id",
        given_day.alias("given_day"),
        F.coalesce(given_day, iso).alias("order_day"),
        time.alias("time"),
        F.col("pizza_size").alias("given_size"),
        F.col("pizza_category").alias("given_category"),
        known_name("pizza_size", SIZES).alias("size"),
        known_name("pizza_category", CATEGORIES).alias("category"),
        round_units("quantity").alias("given_quantity"),
        round_cents("total_price").alias("given_total"),
        F.when(F.col("quantity").isNull(), round_units(F.try_divide(total, unit_price))).alias("computed_quantity"),
        F.when(F.col("total_price").isNull(), round_cents(quantity * unit_price)).alias("computed_total"),
    )
    usual = broadcast_if_small(usual_names(staged, "pizza_name_id", {"size": SIZES, "category": CATEGORIES}), 1_000_000)
    mended = staged.join(usual, "pizza_name_id", "left").select(
        "pizza_id",
        "order_id",
        "pizza_name_id",
        "order_day",
        combine_day_and_time(F.col("order_day"), F.col("time")).alias("order_ts"),
        F.coalesce("size", "usual_size").alias("size"),
        F.coalesce("category", "usual_category").alias("category"),
        F.coalesce("given_quantity", "computed_quantity").alias("quantity"),
        F.coalesce("given_total", "computed_total").alias("total_price"),
        F.struct(
            combine_day_and_time(F.col("given_day"), F.col("time")).alias("order_ts"),
            F.col("given_size").alias("size"),
            F.col("given_category").alias("category"),
            F.col("given_quantity").alias("quantity"),
            F.col("given_total").alias("total_price"),
        ).alias("given"),
    )
    changed = [~F.col(c).eqNullSafe(F.col(f"given.{c}")) for c in ("order_ts", "size", "category", "quantity", "total_price")]
    return mended.withColumn("repaired", reduce(Column.__or__, changed)).drop("given")


def dedupe_order_lines(raw: DataFrame, key: str = "pizza_id") -> DataFrame:
    """Keep one row per line id; rows sharing the id are re-exported copies.

    To keep whole rows, ``dropDuplicates`` sorts them before it shuffles.  Over the files that
    would be all rows of an input split, many times its compressed size, so the rows are shuffled
    to smaller parts first.  The copies of one id go to several parts and are collapsed there, so
    a heavily copied id never gathers all its copies in one task.
    """
    part = F.pmod(F.monotonically_increasing_id(), F.lit(64))
    return raw.repartition(key, part).dropDuplicates([key])

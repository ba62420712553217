"""Column profiles and missing-value counts of a raw table.

All statistics of all columns are computed in one aggregation over one scan:
every column contributes a handful of aggregate expressions, and the single
result row is turned into one row per column with ``stack``.  NaN values of
floating columns are left out of the statistics.

Exact quartiles never gather a column in one task: the distinct values and
their counts are range-partitioned by value, each partition's total is summed
into running offsets over the partitions (one row per partition), and the
rank of every value follows from its partition's offset plus a running sum
inside the partition.  The two order statistics around each quartile are then
read off and interpolated linearly, as NumPy and ``percentile`` do.
``approximate=True`` uses ``percentile_approx`` instead, one pass with a
bounded sketch, and keeps every other statistic exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenflow.session import run_path
from ovenflow.sources.sinks import write_parquet

PROFILE_COLUMNS = [
    "column_name",
    "data_type",
    "count",
    "mean",
    "stddev",
    "min_number",
    "p25",
    "p50",
    "p75",
    "max_number",
    "min_text",
    "max_text",
]

QUARTILES = [0.25, 0.5, 0.75]


def _values(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null for floating types."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    return c


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float] = QUARTILES) -> DataFrame:
    """``column_name, q0, q1, ...``: exact linearly interpolated quantiles of numeric columns.

    Null and NaN values are left out; a column without values has no row.  The
    distinct values of all columns are counted in one pass, dealt out by range
    and written with their partition's number, so that everything after reads the
    same partitions.
    """
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in columns])
    counts = (
        df.select(F.explode(values).alias("x"))
        .select("x.name", "x.v")
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("name", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    parts = df.sparkSession.sparkContext.defaultParallelism
    ranged = write_parquet(
        counts.repartitionByRange(parts, "name", "v").withColumn("pid", F.spark_partition_id()),
        run_path(df.sparkSession, "value-counts"),
    )
    totals = ranged.groupBy("name", "pid").agg(F.sum("c").alias("t"))
    before = Window.partitionBy("name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "name",
        "pid",
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("offset"),
        F.sum("t").over(Window.partitionBy("name")).alias("n"),
    )
    inside = Window.partitionBy("name", "pid").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.join(F.broadcast(offsets), ["name", "pid"]).select(
        "name", "v", "c", "n", (F.col("offset") + F.coalesce(F.sum("c").over(inside), F.lit(0))).alias("start")
    )
    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(p)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n") - 1)

        def at(rank: Column) -> Column:
            covers = (F.col("start") <= rank) & (rank < F.col("start") + F.col("c"))
            return F.max(F.when(covers, F.col("v")))

        aggs += [at(lo).alias(f"lo{i}"), at(hi).alias(f"hi{i}"), F.max(h - lo).alias(f"w{i}")]
    return ranked.groupBy(F.col("name").alias("column_name")).agg(*aggs).select(
        "column_name",
        *[
            (F.col(f"lo{i}") + F.col(f"w{i}") * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(f"q{i}")
            for i in range(len(probs))
        ],
    )


def column_profile(df: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row per column: type, count of values (NaN included), mean, sample stddev, min, quartiles, max.

    Numeric columns fill the numeric statistics; text columns only the
    code-point minimum and maximum.  ``accuracy`` bounds the rank error of
    approximate quartiles to about ``n / accuracy``.
    """
    aggs: list[Column] = []
    for i, field in enumerate(df.schema.fields):
        v = _values(df, field.name)
        numeric = isinstance(field.dataType, T.NumericType)
        aggs.append(F.count(F.col(field.name)).alias(f"c{i}_count"))
        if numeric:
            d = v.cast("double")
            aggs += [
                F.avg(d).alias(f"c{i}_mean"),
                F.stddev_samp(d).alias(f"c{i}_stddev"),
                F.min(d).alias(f"c{i}_min"),
                F.max(d).alias(f"c{i}_max"),
            ]
            if approximate:
                aggs.append(F.percentile_approx(d, QUARTILES, accuracy).alias(f"c{i}_q"))
        elif isinstance(field.dataType, T.StringType):
            aggs += [F.min(v).alias(f"c{i}_tmin"), F.max(v).alias(f"c{i}_tmax")]
    wide = df.agg(*aggs)
    numeric_names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]

    rows = []
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    for i, field in enumerate(df.schema.fields):
        numeric = isinstance(field.dataType, T.NumericType)
        text = isinstance(field.dataType, T.StringType)
        q = F.col(f"c{i}_q") if numeric and approximate else None
        rows.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}_count").cast("bigint").alias("count"),
                (F.col(f"c{i}_mean") if numeric else null_d).alias("mean"),
                (F.col(f"c{i}_stddev") if numeric else null_d).alias("stddev"),
                (F.col(f"c{i}_min") if numeric else null_d).alias("min_number"),
                (q[0] if q is not None else null_d).alias("p25"),
                (q[1] if q is not None else null_d).alias("p50"),
                (q[2] if q is not None else null_d).alias("p75"),
                (F.col(f"c{i}_max") if numeric else null_d).alias("max_number"),
                (F.col(f"c{i}_tmin") if text else null_s).alias("min_text"),
                (F.col(f"c{i}_tmax") if text else null_s).alias("max_text"),
            )
        )
    profile = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if approximate or not numeric_names:
        return profile
    quartiles = exact_quantiles(df, numeric_names).toDF("column_name", "e25", "e50", "e75")
    joined = profile.join(quartiles, "column_name", "left")
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"e{c[1:]}")).alias(c) if c in ("p25", "p50", "p75") else F.col(c)
            for c in PROFILE_COLUMNS
        ]
    )


def missing_value_counts(df: DataFrame) -> DataFrame:
    """Per column, rows whose value is null (or NaN in floating columns)."""
    wide = df.agg(
        *[F.count_if(_is_missing(df, f.name)).alias(f"m{i}") for i, f in enumerate(df.schema.fields)]
    )
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("missing"))
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

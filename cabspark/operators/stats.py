"""Column summaries, quantiles and a least-squares line, each in one pass.

Every statistic of a report is computed in a single aggregation (partial
aggregates per task, one small merge), then the one-row result is reshaped
to one row per column or quantile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column.

    Unlike ``DataFrame.describe`` the values stay numeric. The standard
    deviation is NULL for fewer than two values.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    stats = ["count", "mean", "stddev", "min", "max"]
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{s}").alias(s) for s in stats]) for c in columns]
    )
    return df.agg(*aggs).select(F.explode(rows).alias("r")).select("r.*")


def complete_paid(df: DataFrame, exclude: tuple[str, ...] = ("taxi_id",)) -> DataFrame:
    """Rows with no NULL in any column except ``exclude`` and a positive total."""
    subset = [c for c in df.columns if c not in exclude]
    return df.na.drop(how="any", subset=subset).where(F.col("total_amount") > 0)


def approx_medians(df: DataFrame, columns: dict[str, str], relative_error: float = 0.25) -> DataFrame:
    """Approximate medians (rank error ``relative_error`` times the row count).

    ``columns`` maps output names to input columns. One output row.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    return df.agg(
        *[F.percentile_approx(F.col(src).cast("double"), 0.5, accuracy).alias(out) for out, src in columns.items()]
    )


def lower_medians(df: DataFrame, columns: list[str], label: str = "charge") -> DataFrame:
    """Exact lower median of each column: the smallest value with at least half at or below.

    Uses the discrete percentile, whose partial aggregates are per-value
    counts, so memory follows the number of distinct values (cents amounts
    here), not the row count. The percentile is computed as a double; it is
    cast back to each column's own type, which is exact for money amounts.
    """
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast(types[c]).alias(c) for c in columns
    ]
    row = df.agg(*aggs)
    out = F.array(*[F.struct(F.lit(c).alias(label), F.col(c).alias("median")) for c in columns])
    return row.select("rows", F.explode(out).alias("m")).select(f"m.{label}", "rows", "m.median")


def grouped_lower_medians(df: DataFrame, keys: list[str], columns: list[str], bin_width: float = 0.01) -> DataFrame:
    """Rows (``trips``) and exact lower median of each column per group, for few groups of any size.

    Values are first counted in bins of ``bin_width``, which finds the bin
    that holds each group's median and its place there; only the values of
    that bin are then ranked, so no task ever holds a whole group. ``keys``
    must not be NULL; a column without values has a NULL median.
    """
    def values(frame: DataFrame, column: str) -> DataFrame:
        return frame.where(F.col(column).isNotNull()).select(
            *keys, F.col(column).alias("_value"), F.floor(F.col(column) / bin_width).alias("_bin")
        )

    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))
    for column in columns:
        up_to = Window.partitionBy(*keys).orderBy("_bin")
        median_bin = (
            values(df, column).groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_until", F.sum("_rows").over(up_to))
            .withColumn("_place", F.ceil(F.sum("_rows").over(Window.partitionBy(*keys)) / 2))
            .where((F.col("_until") >= F.col("_place")) & (F.col("_until") - F.col("_rows") < F.col("_place")))
            .select(*keys, "_bin", (F.col("_place") - F.col("_until") + F.col("_rows")).alias("_place"))
        )
        within = Window.partitionBy(*keys).orderBy("_value")
        medians = (
            values(df, column).join(median_bin, [*keys, "_bin"])
            .groupBy(*keys, "_value", "_place").agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_until", F.sum("_rows").over(within))
            .where(F.col("_until") >= F.col("_place"))
            .groupBy(*keys).agg(F.min("_value").alias(column))
        )
        out = out.join(medians, keys, "left")
    return out


def quantile_table(df: DataFrame, columns: list[str], quantiles=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each column, one row per (column, q)."""
    qs = list(quantiles)
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(c) for c in columns])
    out = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(c)[i].alias("value"))
            for c in columns
            for i, q in enumerate(qs)
        ]
    )
    return row.select(F.explode(out).alias("r")).select("r.*")


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` with R², in one pass.

    Uses Spark's numerically stable co-moment aggregates. All three values
    are NULL with fewer than two rows or when every x is equal.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    pairs = df.select(xs.alias("x"), ys.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    m = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    valid = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(valid, F.col("cxy") / F.col("vx"))
    intercept = F.when(valid, F.col("my") - slope * F.col("mx"))
    # SSE / SST = 1 - cov^2 / (var_x var_y) for the least-squares line.
    r2 = F.when(valid & (F.col("vy") > 0), F.lit(1.0) - (F.col("vy") - F.col("cxy") * F.col("cxy") / F.col("vx")) / F.col("vy"))
    return m.select(intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"), F.col("n").alias("rows"))

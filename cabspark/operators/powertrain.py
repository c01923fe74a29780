"""Fleet powertrain mix from the medallion vehicle registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabspark.functions import trim_white


def category(c: str | F.Column) -> F.Column:
    """Vehicle type as a category: trimmed, upper-cased; NULL and blank become ``""``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.upper(trim_white(c)), F.lit(""))


def category_counts(registry: DataFrame, column: str = "vehicle_type") -> DataFrame:
    """Records per category, most common first; every record counts."""
    return (
        registry.groupBy(category(column).alias(column))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.col(column))
    )


def _hundredths(part: F.Column, total: F.Column) -> F.Column:
    """``round(100 * part / total, 2) * 100`` half away from zero, in exact integer arithmetic."""
    numerator = (F.lit(20000) * part + total).cast("decimal(38,0)")
    denominator = (F.lit(2) * total).cast("decimal(38,0)")
    # Exact integer division: subtract the remainder so the quotient is whole
    # (a plain decimal quotient is rounded to 6 places before any floor).
    return ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")


def with_percent(counts: DataFrame, part: str, total: F.Column, label: bool = True) -> DataFrame:
    """Add ``percent`` (2 decimals) and optionally ``percent_label`` such as ``64.23%``."""
    h = _hundredths(F.col(part), total)
    out = counts.withColumn("_h", h).withColumn("percent", F.col("_h") / F.lit(100.0))
    if label:
        text = F.concat(
            F.floor(F.col("_h") / 100).cast("bigint").cast("string"),
            F.lit("."),
            F.lpad((F.col("_h") % 100).cast("string"), 2, "0"),
            F.lit("%"),
        )
        out = out.withColumn("percent_label", text)
    return out.drop("_h")


def category_shares(counts: DataFrame, column: str = "vehicle_type") -> DataFrame:
    """Each category's share of all records; the total is a scalar subquery."""
    total = counts.agg(F.sum("records")).scalar()
    return with_percent(counts, "records", total).select(column, "records", "percent", "percent_label")


def _moment(column: str) -> F.Column:
    """When a record was made, then its category: the greatest is a licence's latest record."""
    date = F.coalesce(F.try_to_timestamp(F.col("last_date_updated"), F.lit("MM/dd/yyyy")),
                      F.lit("0001-01-01 00:00:00").cast("timestamp"))
    parts = F.split(trim_white("last_time_updated"), ":")
    minutes = F.coalesce(parts.getItem(0).try_cast("int") * 60 + parts.getItem(1).try_cast("int"), F.lit(-1))
    return F.struct(date.alias("d"), minutes.alias("m"), category(column).alias("c"))


def latest_per_vehicle(registry: DataFrame, key: str = "license_number", column: str = "vehicle_type") -> DataFrame:
    """Each licence's category from its most recent record.

    Recency is the update date, then time (a missing time counts as
    earliest); ties go to the greatest category. A partial aggregate, so a
    licence with many updates is reduced map-side.
    """
    return registry.groupBy(key).agg(F.max_by(category(column), _moment(column)).alias(column))


def shares_by_vehicle(registry: DataFrame, key: str = "license_number", column: str = "vehicle_type") -> DataFrame:
    """Category shares counting each licence once, by its latest record."""
    latest = latest_per_vehicle(registry, key, column)
    counts = latest.groupBy(column).agg(F.count(F.lit(1)).alias("vehicles"))
    total = latest.agg(F.count(F.lit(1))).scalar()
    return with_percent(counts, "vehicles", total, label=False).select(column, "vehicles", "percent")


def monthly_history(registry: DataFrame, key: str = "license_number", column: str = "vehicle_type") -> DataFrame:
    """Each month's vehicles per category, their share, and how many switched into it since the month before.

    A licence counts from its first record on, in the category of its latest
    record up to the month's end. Only changes are counted per licence; their
    running sums over the few months and categories give the mix.
    """
    month = F.trunc(F.try_to_timestamp(F.col("last_date_updated"), F.lit("MM/dd/yyyy")).cast("date"), "month")
    monthly = registry.where(month.isNotNull()).groupBy(key, month.alias("month")).agg(F.max_by(category(column), _moment(column)).alias("now"))
    earlier = F.lag("now").over(Window.partitionBy(key).orderBy("month"))
    moves = monthly.withColumn("before", earlier).where("before is null or before != now")
    joined = F.struct(F.col("now").alias(column), F.lit(1).alias("change"), F.col("before").isNotNull().cast("int").alias("switched"))
    left = F.struct(F.col("before").alias(column), F.lit(-1).alias("change"), F.lit(0).alias("switched"))
    changes = (
        moves.select("month", F.explode(F.array(joined, left)).alias("move")).where(F.col(f"move.{column}").isNotNull())
        .groupBy("month", f"move.{column}").agg(F.sum("move.change").alias("change"), F.sum("move.switched").alias("switched_in"))
    )
    # Months without any change still belong to the history.
    ends = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = F.sequence(ends.select("first").scalar(), ends.select("last").scalar(), F.expr("interval 1 month"))
    grid = changes.select(column).distinct().select(column, F.explode(months).alias("month"))
    so_far = Window.partitionBy(column).orderBy("month")
    counts = grid.join(changes, ["month", column], "left").select(
        "month", column, F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("vehicles"), F.coalesce("switched_in", F.lit(0)).alias("switched_in")
    )
    totals = counts.withColumn("_total", F.sum("vehicles").over(Window.partitionBy("month"))).where("vehicles > 0")
    return with_percent(totals, "vehicles", F.col("_total"), label=False).select("month", column, "vehicles", "percent", "switched_in")

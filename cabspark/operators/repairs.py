"""Repairing known faults of raw trip rows, with a record of what was changed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabspark.functions import currency_amount, text_to_double
from cabspark.operators.trips import normalize_chicago, normalize_yellow
from cabspark.schema import TRIP_COLUMNS, YELLOW_LAYOUTS

CHICAGO_POINTS = [(f"{end}_centroid_latitude", f"{end}_centroid_longitude") for end in ("pickup", "dropoff")]
YELLOW_POINTS = [(f"{end}_latitude", f"{end}_longitude") for end in ("pickup", "dropoff")]
CHICAGO_AMOUNTS = ["fare", "extras", "tips", "tolls", "trip_total"]

#: Charges that are never negative: a sign in front of them is a fault of the feed.
CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]


def _any(conditions):
    return reduce(or_, [F.coalesce(c, F.lit(False)) for c in conditions], F.lit(False))


def swap_points(raw: DataFrame, points: list[tuple[str, str]]) -> DataFrame:
    """Exchange latitude and longitude of points south of the equator and east of Greenwich.

    Both cities lie north and west, so such a point has its values in the
    wrong order. ``swapped_point`` tells whether a row had one.
    """
    wrong = {p: F.coalesce((text_to_double(p[0]) < 0) & (text_to_double(p[1]) > 0), F.lit(False)) for p in points}
    values = {}
    for (lat, lon), swap in wrong.items():
        values[lat] = F.when(swap, F.col(lon)).otherwise(F.col(lat))
        values[lon] = F.when(swap, F.col(lat)).otherwise(F.col(lon))
    return raw.withColumns(values | {"swapped_point": _any(wrong.values())})


def drop_thousands_commas(raw: DataFrame, amounts: list[str]) -> DataFrame:
    """Remove commas from money texts; ``thousands_comma`` tells whether that made one readable."""
    plain = {a: F.translate(a, ",", "") for a in amounts}
    gained = _any(currency_amount(a).isNull() & currency_amount(text).isNotNull() for a, text in plain.items())
    return raw.withColumns(plain | {"thousands_comma": gained})


def positive_charges(trips: DataFrame) -> DataFrame:
    """Take the sign from negative charges; ``negative_charge`` tells whether a row had one."""
    return trips.withColumns({c: F.abs(c) for c in CHARGES} | {"negative_charge": _any(F.col(c) < 0 for c in CHARGES)})


def _listed(trips: DataFrame) -> DataFrame:
    codes = ["negative_charge", "swapped_point", "thousands_comma"]
    return trips.select(*TRIP_COLUMNS, F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in codes])).alias("repairs"))


def repair_chicago(raw: DataFrame) -> DataFrame:
    """Typed Chicago trips from raw rows, repaired; ``repairs`` lists what changed a row, in text order."""
    fixed = drop_thousands_commas(swap_points(raw, CHICAGO_POINTS), CHICAGO_AMOUNTS)
    return _listed(positive_charges(normalize_chicago(fixed, keep=("swapped_point", "thousands_comma"))))


def repair_yellow(raw: DataFrame) -> DataFrame:
    """Typed yellow-cab trips from raw rows in the 2015 naming, repeats taken once, repaired like Chicago's.

    Rows are repeats when all fields of the feed are equal. Amounts of this
    feed have no thousands separators.
    """
    fixed = swap_points(raw.select(YELLOW_LAYOUTS[2015]).distinct(), YELLOW_POINTS)
    trips = normalize_yellow(fixed.withColumn("thousands_comma", F.lit(False)), keep=("swapped_point", "thousands_comma"))
    return _listed(positive_charges(trips))

"""Coordinates: rounding to grid cells and great-circle distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EARTH_RADIUS_MILES = 3958.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snap(c: Column | str, precision: int) -> Column:
    """Round a coordinate half away from zero to ``precision`` decimals."""
    return F.round(_col(c), precision)


def _fixed_text(c: Column, precision: int) -> Column:
    # Round the double, then print through a decimal so the text always has
    # exactly `precision` decimals and never shows a negative zero.
    return F.round(c, precision).try_cast(DecimalType(38, precision)).cast("string")


def cell_key(lat: Column | str, lon: Column | str, precision: int) -> Column:
    """Grid-cell key ``"<lat>,<lon>"`` with fixed decimals, e.g. ``40.750,-74.000``.

    NULL when either coordinate is NULL. The comma keeps keys such as
    (1.1, 11.1) and (11.1, 1.1) apart.
    """
    return F.concat(_fixed_text(_col(lat), precision), F.lit(","), _fixed_text(_col(lon), precision))


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in miles on a sphere of radius 3958.8 miles."""
    rad = math.pi / 180.0
    phi1 = _col(lat1) * rad
    phi2 = _col(lat2) * rad
    dphi = (_col(lat2) - _col(lat1)) * rad
    dlmb = (_col(lon2) - _col(lon1)) * rad
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))


def format_point(lat: Column | str, lon: Column | str) -> Column:
    """A point as ``"lat,lon"`` text, the form routing services take; NULL if either is missing."""
    return F.concat(_col(lat).cast("string"), F.lit(","), _col(lon).cast("string"))


def split_point(point: Column | str) -> tuple[Column, Column]:
    """Latitude and longitude back from ``"lat,lon"`` text (NULL when not numeric)."""
    p = _col(point)
    return (
        F.split_part(p, F.lit(","), F.lit(1)).try_cast("double"),
        F.split_part(p, F.lit(","), F.lit(2)).try_cast("double"),
    )

"""Coordinate parsing and great-circle distance as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taproom.functions.text import col, trim_ws

EARTH_RADIUS_KM = 6371.0088
_PLAIN_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"


def plain_decimal(c) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    t = trim_ws(col(c))
    return F.when(t.rlike(_PLAIN_DECIMAL), t.cast("double"))


def located(lat: Column, lon: Column) -> Column:
    """Both parsed, inside the valid ranges and not both zero."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lon == 0.0))
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))

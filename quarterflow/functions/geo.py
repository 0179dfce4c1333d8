"""Positions: grid cells and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
CELLS_PER_DEGREE = 100


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def grid_cell(coord: Column | str, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Index of the 1/cells_per_degree-degree cell holding a coordinate (double product, floor)."""
    return F.floor(_c(coord) * F.lit(float(cells_per_degree))).cast("int")


def usable_position(lon: Column | str, lat: Column | str) -> Column:
    """Both coordinates present and neither is the 0.0 placeholder."""
    return (
        _c(lon).isNotNull() & _c(lat).isNotNull() & (_c(lon) != F.lit(0.0)) & (_c(lat) != F.lit(0.0))
    )


def haversine_km(lon1, lat1, lon2, lat2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two positions given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))

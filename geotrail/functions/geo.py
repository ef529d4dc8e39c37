"""Geographic column expressions: great-circle distance and grid cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from geotrail.schema import CELL_DECIMALS, EARTH_RADIUS_KM


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    Null when any coordinate is null. The haversine term is clamped to 1 so
    that rounding never pushes asin out of its domain; the clamp is applied
    only to a non-null term, because ``least`` ignores nulls.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2) - F.radians(lat1)
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    h = F.when(h.isNotNull(), F.least(h, F.lit(1.0)))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(h))


def cell_index(coord, decimals: int = CELL_DECIMALS) -> Column:
    """Integer grid index of a coordinate: coord * 10^decimals in double
    precision, rounded to the nearest integer with exact halves to even."""
    return F.rint(coord * F.lit(float(10**decimals))).cast("bigint")


def in_cell(lat, lon, target_lat: float, target_lon: float, decimals: int = CELL_DECIMALS) -> Column:
    """True when (lat, lon) falls in the grid cell of (target_lat, target_lon).

    The exact test compares integer cells. A slightly wider ``between`` box on
    the raw coordinates is added so that Parquet can skip row groups by their
    statistics; it never excludes a point of the cell.
    """
    scale = float(10**decimals)
    cell_lat = round(target_lat * scale)
    cell_lon = round(target_lon * scale)
    (lat_lo, lat_hi), (lon_lo, lon_hi) = cell_box(cell_lat, cell_lon, decimals)
    return (
        F.col(lat).between(lat_lo, lat_hi)
        & F.col(lon).between(lon_lo, lon_hi)
        & (cell_index(F.col(lat), decimals) == F.lit(cell_lat))
        & (cell_index(F.col(lon), decimals) == F.lit(cell_lon))
    )


def cell_box(cell_lat: int, cell_lon: int, decimals: int = CELL_DECIMALS):
    """Coordinate ranges that contain every point of a cell, with a margin."""
    scale = float(10**decimals)
    margin = 0.6 / scale
    return (
        (cell_lat / scale - margin, cell_lat / scale + margin),
        (cell_lon / scale - margin, cell_lon / scale + margin),
    )


def space_km(lat, lon, radius_km: float = EARTH_RADIUS_KM) -> list[Column]:
    """A point's place in space, in km from the centre of the Earth."""
    phi, lam = F.radians(lat), F.radians(lon)
    return [radius_km * v for v in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def cube(lat, lon, edge_km: float, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """The cube of an edge length that a point lies in, as a struct ``x, y, z``.

    Space is cut into cubes, not the globe into degrees, so neither the poles
    nor the date line matter."""
    return F.struct(*[F.floor(v / edge_km).alias(name) for name, v in zip("xyz", space_km(lat, lon, radius_km))])


def cubes_around(lat, lon, edge_km: float, reach_km: float, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """All cubes of an edge length that a box around a point touches, which reaches ``reach_km`` in each direction.

    They hold every point up to ``reach_km`` away. Of two points no further
    apart than ``2 * reach_km``, the boxes have a cube in common."""
    x, y, z = (F.sequence(F.floor((v - reach_km) / edge_km), F.floor((v + reach_km) / edge_km)) for v in space_km(lat, lon, radius_km))
    whole = lambda i, j, k: F.struct(i.alias("x"), j.alias("y"), k.alias("z"))
    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(z, lambda k: whole(i, j, k))))))

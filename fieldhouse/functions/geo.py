"""Distance expressions, all built from Spark's own math functions so they
stay inside generated code.

Two metrics are used by the league jobs:

* planar distance in degrees, ``sqrt(dlat^2 + dlon^2)``, which the venue
  study uses to send teams to their nearest event;
* haversine miles, which the travel study uses between teams, events and
  airports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth's diameter in miles used by the travel study's mileage function.
EARTH_DIAMETER_MILES = 7926.3352


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_miles(alat, alng, blat, blng) -> Column:
    """Great-circle miles between two points given in degrees.

    ``h = sin^2(dlat/2) + sin^2(dlon/2) * cos(lat1) * cos(lat2)`` and the
    distance is ``diameter * asin(sqrt(h))``.  Rounding can push ``h`` a hair
    above 1 for antipodal points, where ``asin`` would return NaN, so it is
    capped at 1.  Any NULL coordinate gives NULL.
    """
    lat1, lng1, lat2, lng2 = (F.radians(_col(c)) for c in (alat, alng, blat, blng))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.pow(F.sin((lng2 - lng1) / 2), 2) * F.cos(lat1) * F.cos(
        lat2
    )
    capped = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(EARTH_DIAMETER_MILES) * F.asin(F.sqrt(capped))


def planar_distance(alat, alng, blat, blng) -> Column:
    """Euclidean distance in degrees between two (lat, lon) points."""
    dlat = _col(alat) - _col(blat)
    dlng = _col(alng) - _col(blng)
    return F.sqrt(dlat * dlat + dlng * dlng)


def unit_vector(lat, lng) -> tuple[Column, Column, Column]:
    """The point as x, y, z on the unit sphere.

    Straight-line (chord) distance between unit vectors grows with the
    great-circle distance, so neighbour searches on the sphere can bucket
    these three coordinates like any other 3-D points; that handles the
    poles and the date line with no special cases.
    """
    la = F.radians(_col(lat))
    lo = F.radians(_col(lng))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def with_geodistance(df, alat: str, alng: str, blat: str, blng: str, name: str = "geodistance"):
    """Add haversine miles between two coordinate pairs of each row."""
    return df.withColumn(name, haversine_miles(alat, alng, blat, blng))

"""Geographic expressions: zip prefix keys and great-circle distances."""

from pyspark.sql import Column, functions as F

from emporia.functions.text import strip

EARTH_RADIUS_KM = 6371.0


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def zip_key(col: Column | str) -> Column:
    """Zip prefix as a five-character key: stripped, and left-padded with zeros when it is
    one to four digits (exports sometimes drop the leading zero)."""
    s = strip(_col(col))
    return F.when(s.rlike(r"^[0-9]{1,4}$"), F.lpad(s, 5, "0")).otherwise(s)


def great_circle_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Haversine distance in kilometres on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))

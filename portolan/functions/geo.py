"""Geographic distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6378.1


def great_circle_km(point_a: str, point_b: str) -> Column:
    """Return the haversine distance between two latitude/longitude structs; null if one is missing."""
    haversine = f"""
        pow(sin(radians({point_a}.latitude - {point_b}.latitude) / 2), 2)
        + cos(radians({point_a}.latitude)) * cos(radians({point_b}.latitude))
        * pow(sin(radians({point_a}.longitude - {point_b}.longitude) / 2), 2)
    """
    central_angle = f"2 * asin(sqrt(least(greatest({haversine}, 0), 1)))"
    return F.expr(
        f"CASE WHEN ({haversine}) IS NOT NULL THEN {central_angle} * {EARTH_RADIUS_KM} END"
    )

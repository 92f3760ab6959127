"""Great-circle distance expressions."""

import math

from kerbside.functions.literals import literal
from kerbside.settings import Zone

EARTH_RADIUS_M = 6_371_000


def metres_from_centre(lat: str, lon: str, zone: Zone) -> str:
    """Return the haversine distance in metres from a point to the zone's centre."""
    lat_term = f"pow(sin(radians({lat} - {literal(zone.lat)}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon} - {literal(zone.lon)}) / 2), 2)"
    cos_lat_product = (
        f"{literal(math.cos(math.radians(zone.lat)))} * cos(radians({lat}))"
    )
    return f"({2 * EARTH_RADIUS_M} * asin(sqrt({lat_term} + {cos_lat_product} * {lon_term})))"

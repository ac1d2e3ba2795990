"""Column -> Column expressions used by the jobs and registered for SQL."""

from geoaudience.functions.geo import (
    cell_center,
    cell_center_distance_m,
    cell_id,
    cell_rect_distance_m,
    haversine_m,
    proximity_tier,
)
from geoaudience.functions.network import ipv4_number, is_ipv4
from geoaudience.functions.text import (
    address_type,
    full_match,
    greatest_strict,
    normalize_address,
    street_number,
    strip_digits,
)

__all__ = [
    "address_type",
    "cell_center",
    "cell_center_distance_m",
    "cell_id",
    "cell_rect_distance_m",
    "full_match",
    "greatest_strict",
    "haversine_m",
    "ipv4_number",
    "is_ipv4",
    "normalize_address",
    "proximity_tier",
    "street_number",
    "strip_digits",
]

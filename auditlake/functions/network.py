"""IPv4 conversion, CIDR matching and great-circle distances."""

from collections.abc import Iterable
from functools import reduce
from ipaddress import IPv4Network
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MAX_IPV4 = 2**32 - 1

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4_PATTERN = rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def ipv4_to_long(address: str) -> Column:
    """Convert a dotted IPv4 address to its 32-bit value; null for IPv6 or invalid input."""
    octets = [
        F.split_part(address, F.lit("."), F.lit(n)).cast("long") for n in (1, 2, 3, 4)
    ]
    return F.when(
        F.col(address).rlike(_IPV4_PATTERN),
        reduce(lambda acc, octet: acc * 256 + octet, octets),
    )


def in_networks(ip_number: Column, networks: Iterable[str]) -> Column:
    """Check whether an `ipv4_to_long` value is in any of the CIDR `networks`; false for null."""
    cidr_blocks = [IPv4Network(network) for network in networks]
    conditions = [
        ip_number.between(int(block[0]), int(block[-1])) for block in cidr_blocks
    ]
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )

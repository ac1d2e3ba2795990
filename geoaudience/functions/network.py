"""IPv4 address parsing as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"([0-9]{1,3})"
_IPV4 = r"\A" + r"\.".join([_OCTET] * 4) + r"\z"


def ipv4_number(ip) -> Column:
    """32-bit number of a dotted-quad IPv4 text, big-endian.

    Valid text is exactly four decimal octets 0-255 joined by ``.`` with
    nothing else (no spaces, signs or empty octets).  Anything else, including
    IPv6 and ``''``, gives NULL.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    shaped = ip.rlike(_IPV4)
    octets = [F.regexp_extract(ip, _IPV4, i).try_cast("long") for i in range(1, 5)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(shaped, F.when(in_range, number))


def is_ipv4(ip) -> Column:
    """True for a valid IPv4 text, False otherwise (NULL for NULL)."""
    ip = F.col(ip) if isinstance(ip, str) else ip
    return F.when(ip.isNotNull(), ipv4_number(ip).isNotNull())

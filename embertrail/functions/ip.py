"""IPv4 address columns: validation, integer form and /16 join bucket.

An address is valid when the whole text is four decimal numbers 0-255 joined
by dots, each without sign, spaces or a leading zero (a lone 0 is fine).
Everything else - IPv6, wrong part count, out-of-range parts, padding,
empty text - maps to NULL rather than an error, so invalid addresses simply
drop out of joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

# Width of the coarse join bucket: addresses sharing their top 16 bits.
BUCKET_BITS = 16


def is_valid_ipv4(address: Column) -> Column:
    """True for a valid dotted IPv4 text, False otherwise, NULL for NULL."""
    return address.rlike(IPV4_PATTERN)


def ip_to_int(address: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d as bigint for a valid address, else NULL."""
    parts = F.split(address, r"\.")
    value = (
        F.get(parts, 0).cast("bigint") * F.lit(16777216)
        + F.get(parts, 1).cast("bigint") * F.lit(65536)
        + F.get(parts, 2).cast("bigint") * F.lit(256)
        + F.get(parts, 3).cast("bigint")
    )
    return F.when(is_valid_ipv4(address), value)


def int_to_ip(ip_int: Column) -> Column:
    """Dotted text of an address integer."""
    return F.concat_ws(".", *(F.shiftright(ip_int, bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0)))


def ip_to_join_key(ip_int: Column, bucket_bits: int = BUCKET_BITS) -> Column:
    """First address of the bucket holding ``ip_int``: n - n mod 2^bits."""
    width = 1 << bucket_bits
    return ip_int - F.pmod(ip_int, F.lit(width))


def bucket_index(ip_int: Column, bucket_bits: int = BUCKET_BITS) -> Column:
    """Index of the bucket holding ``ip_int`` (n div 2^bits)."""
    return F.shiftright(ip_int, bucket_bits)


def parse_ip(address: Column) -> Column:
    """struct<host string, family int, ipv4 bigint> for a valid address, else NULL."""
    return F.when(
        is_valid_ipv4(address),
        F.struct(
            address.alias("host"),
            F.lit(4).cast("int").alias("family"),
            ip_to_int(address).alias("ipv4"),
        ),
    )

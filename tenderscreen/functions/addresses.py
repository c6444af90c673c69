"""Normalize IP addresses to a canonical form: 8 hex digits for IPv4 and 32 for IPv6.

Addresses of the same version sort in bit order, so those sharing the longest prefix are adjacent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    format_string,
    left,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    repeat,
    split,
    split_part,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from tenderscreen.functions.columns import ColumnOrName, let

IPV4_DIGITS, IPV6_DIGITS = 8, 32

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_SUFFIX = rf"(?:\A|:){_OCTET}(?:\.{_OCTET}){{3}}\z"
_GROUPS = "(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,7})?"
_MAPPED_PREFIX = "0" * 20 + "ffff"


def canonical_address(ip: ColumnOrName) -> Column:
    """Convert a dotted IPv4 address or any RFC 4291 form of IPv6 to hex digits; null if invalid.

    Case and surrounding spaces are ignored, and IPv4-mapped addresses are treated as IPv4. Octets
    with leading zeros, zone ids and prefix lengths are rejected.
    """
    digits = let(let(lower(trim(ip)), _dotted_to_hex_groups), _expand_ipv6)
    return regexp_replace(digits, rf"\A{_MAPPED_PREFIX}", "")


def _dotted_to_hex_groups(text: Column) -> Column:
    """Convert a dotted IPv4 suffix to two hex groups, and plain IPv4 to IPv4-mapped form."""
    octets = split(substring_index(text, ":", -1), r"\.")
    groups = format_string(
        "%02x%02x:%02x%02x", *[octets[n].cast("int") for n in range(4)]
    )
    without_suffix = regexp_replace(text, r"[0-9.]{7,15}\z", "")
    prefix = when(text.contains(":"), without_suffix).otherwise("::ffff:")
    return when(text.rlike(_IPV4_SUFFIX), concat(prefix, groups)).otherwise(text)


def _expand_ipv6(text: Column) -> Column:
    """Expand an IPv6 address to 32 hex digits. Requires eight groups without ``::``, fewer with."""

    def pad_groups(part: int) -> Column:
        groups = array_remove(split(split_part(text, lit("::"), lit(part)), ":"), "")
        return array_join(transform(groups, lambda group: lpad(group, 4, "0")), "")

    def join_with_zeros(parts: Column) -> Column:
        missing = IPV6_DIGITS - length(parts[0]) - length(parts[1])
        has_valid_length = when(text.contains("::"), missing > 0).otherwise(
            missing == 0
        )
        return when(
            has_valid_length, concat(parts[0], repeat(lit("0"), missing), parts[1])
        )

    is_well_formed = text.rlike(rf"\A{_GROUPS}(?:::{_GROUPS})?\z")
    return when(
        is_well_formed, let(array(pad_groups(1), pad_groups(2)), join_with_zeros)
    )


def subnet(address: ColumnOrName) -> Column:
    """Return the /24 prefix of a canonical IPv4 address, or the /64 prefix of an IPv6 one."""
    return left(address, when(length(address) == IPV4_DIGITS, 6).otherwise(16))


def common_prefix_length(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Count the leading bits shared by two canonical addresses of the same IP version."""
    counts = []
    for start in range(0, IPV6_DIGITS, 8):
        a, b = (
            conv(substring(x, start + 1, 8), 16, 10).cast("long")
            for x in (first, second)
        )
        counts.append(when(a != b, 4 * start + 32 - length(F.bin(a.bitwiseXOR(b)))))
    return coalesce(*counts, 2 * (length(first) + length(second)))

"""Column expressions for IP address strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    repeat,
    replace,
    shiftright,
    substr,
    substring_index,
    transform,
    when,
)

# The first six groups of an IPv4-mapped IPv6 address.
IPV4_MAPPED = "0:0:0:0:0:ffff:"


def address_block(address: Column) -> Column:
    """Return the address's /24 (IPv4) or /48 (IPv6), the smallest independently routed blocks.

    Equivalent notations yield the same block. IPv4-mapped addresses yield their IPv4 block.
    """
    ipv6_block = transform(array(_expand_ipv6(address)), _ipv6_block)[0]
    return when(address.contains(":"), ipv6_block).otherwise(_ipv4_block(address))


def _ipv4_block(address: Column) -> Column:
    return concat(substring_index(address, ".", 3), lit(".0/24"))


def _ipv6_block(address: Column) -> Column:
    suffix = substr(address, lit(len(IPV4_MAPPED) + 1))
    high, low = (
        conv(substring_index(suffix, ":", index), 16, 10).try_cast("int")
        for index in (1, -1)
    )
    octets = concat_ws(".", shiftright(high, 8), high % 256, shiftright(low, 8))
    mapped_block = _ipv4_block(when(suffix.contains("."), suffix).otherwise(octets))
    native_block = concat(substring_index(address, ":", 3), lit("::/48"))
    return when(address.startswith(IPV4_MAPPED), mapped_block).otherwise(native_block)


def _expand_ipv6(address: Column) -> Column:
    """Normalize an IPv6 address: expand `::`, lowercase it and strip leading zeros."""
    num_groups = regexp_count(address, lit("[^:]+")) + address.contains(".").cast("int")
    expanded = replace(
        address, lit("::"), concat(repeat(lit(":0"), 8 - num_groups), lit(":"))
    )
    return regexp_replace(lower(btrim(expanded, lit(":"))), r"\b0+(?=\w)", "")

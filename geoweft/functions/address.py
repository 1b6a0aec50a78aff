"""IPv4 address and CIDR block expressions, built from native Spark functions.

Spark has no IP type, so an address is a ``bigint`` in ``[0, 2^32)`` and a
block is an inclusive pair ``(range_lo, range_hi)`` plus its prefix length.
Every expression here stays inside whole-stage code generation: a regex
guard decides validity and plain integer arithmetic does the rest.

Grammar (both for submitted addresses and for block networks):

* an octet is a decimal 0-255 written without leading zeros, signs or spaces;
* an address is exactly four octets joined by '.', optionally preceded by
  '::ffff:' in any letter case (an IPv4-mapped IPv6 address);
* a network is a dotted quad optionally followed by '/len', len a decimal
  0-32 without leading zeros; a bare address is a /32 and host bits are
  cleared.  Network text carries no '::ffff:' prefix.

Java's ``$`` also matches before a final line break, so patterns end in
``\\z``; ``[0-9]`` keeps full-width digits out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_SPACE = 1 << 32
MAX_ADDRESS = ADDRESS_SPACE - 1

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
DOTTED_QUAD = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}"
ADDRESS_PATTERN = rf"^(?:(?i:::ffff:))?({DOTTED_QUAD})\z"
NETWORK_PATTERN = rf"^({DOTTED_QUAD})(?:/(3[0-2]|[12]?[0-9]))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quad_to_long(quad: Column) -> Column:
    """A validated dotted quad to its number; null for the empty string."""
    return _parts_to_long(F.split(quad, r"\."))


def _parts_to_long(parts: Column) -> Column:
    """The four octets of an address to its number; null if there are none."""
    value = F.lit(0).cast("bigint")
    for i, weight in enumerate((16777216, 65536, 256, 1)):
        value = value + F.get(parts, i).try_cast("bigint") * F.lit(weight).cast("bigint")
    return value


def ipv4_to_long(ip: Column | str) -> Column:
    """Submitted address text to its 32-bit number, null when not a valid IPv4 address."""
    return _quad_to_long(F.regexp_extract(_col(ip), ADDRESS_PATTERN, 1))


def block_size(prefix_len: Column | str) -> Column:
    """Number of addresses of a prefix length: 2^(32-len), as bigint."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - _col(prefix_len))


def cidr_range(network: Column | str) -> Column:
    """Network text to ``struct<prefix_len int, range_lo bigint, range_hi bigint, host_bits_set boolean>``.

    All four fields are null when the text is malformed.
    """
    net = _col(network)
    quad = F.regexp_extract(net, NETWORK_PATTERN, 1)
    length_text = F.regexp_extract(net, NETWORK_PATTERN, 2)
    ok = quad != ""
    prefix_len = F.when(ok, F.when(length_text == "", F.lit(32)).otherwise(length_text.try_cast("int")))
    addr = _quad_to_long(quad)
    size = block_size(prefix_len)
    lo = addr - F.pmod(addr, size)
    return F.struct(
        prefix_len.alias("prefix_len"),
        F.when(ok, lo).alias("range_lo"),
        F.when(ok, lo + size - 1).alias("range_hi"),
        F.when(ok, addr != lo).alias("host_bits_set"),
    )


def ip_in_cidr(ip: Column | str, network: Column | str) -> Column:
    """True when the address lies in the network of the same row; false, never null, otherwise."""
    address, block = ipv4_to_long(ip), cidr_range(network)
    return F.coalesce(address.between(block["range_lo"], block["range_hi"]), F.lit(False))


def address_in_ranges(address: Column | str, ranges: Iterable[tuple[int, int]]) -> Column:
    """True when a parsed address lies in one of ``(range_lo, prefix_len)``; false, never null, otherwise.

    One set lookup per prefix length present, however long the list is.
    """
    starts: dict[int, set[int]] = {}
    for lo, prefix_len in ranges:
        starts.setdefault(prefix_len, set()).add(lo)
    inside = F.lit(False)
    for prefix_len, los in sorted(starts.items()):
        inside = inside | mask_to_prefix(address, prefix_len).isin(sorted(los))
    return F.coalesce(inside, F.lit(False))


def add_address_column(df, ip: str = "ip", out: str = "address"):
    """Add the parsed address of column ``ip`` as ``out`` (null when invalid).

    Staged through a helper column, so the text is taken apart once per row.
    """
    parts = F.split(F.regexp_extract(F.col(ip), ADDRESS_PATTERN, 1), r"\.")
    return df.withColumn("_parts", parts).withColumn(out, _parts_to_long(F.col("_parts"))).drop("_parts")


def add_cidr_columns(df, network: str = "network"):
    """Add ``prefix_len, range_lo, range_hi, host_bits_set`` parsed from ``network``.

    All four are null when the text is malformed.  Staged through helper
    columns so that each regex and each number is computed once per row.
    """
    staged = (
        df.withColumn("_quad", F.regexp_extract(F.col(network), NETWORK_PATTERN, 1))
        .withColumn("_lentext", F.regexp_extract(F.col(network), NETWORK_PATTERN, 2))
        .withColumn(
            "prefix_len",
            F.when(F.col("_quad") != "", F.when(F.col("_lentext") == "", F.lit(32)).otherwise(F.col("_lentext").try_cast("int"))),
        )
        .withColumn("_parts", F.split("_quad", r"\."))
        .withColumn("_addr", _parts_to_long(F.col("_parts")))
        .withColumn("_size", block_size("prefix_len"))
        .withColumn("range_lo", F.col("_addr") - F.pmod(F.col("_addr"), F.col("_size")))
        .withColumn("range_hi", F.col("range_lo") + F.col("_size") - 1)
        .withColumn("host_bits_set", F.col("_addr") != F.col("range_lo"))
    )
    return staged.drop("_quad", "_lentext", "_parts", "_addr", "_size")


def long_to_ipv4(address: Column | str) -> Column:
    """A 32-bit number to its plain dotted form."""
    a = _col(address).cast("bigint")
    return F.when(
        a.isNotNull(),
        F.concat_ws(
            ".",
            F.shiftright(a, 24).bitwiseAND(255),
            F.shiftright(a, 16).bitwiseAND(255),
            F.shiftright(a, 8).bitwiseAND(255),
            a.bitwiseAND(255),
        ),
    )


def canonical_network(range_lo: Column | str, prefix_len: Column | str) -> Column:
    """Canonical 'a.b.c.d/len' text of a block."""
    return F.concat(long_to_ipv4(range_lo), F.lit("/"), _col(prefix_len).cast("string"))


def mask_to_prefix(address: Column | str, prefix_len: int) -> Column:
    """The first address of the /prefix_len block holding ``address``."""
    size = 1 << (32 - prefix_len)
    return _col(address) - F.pmod(_col(address), F.lit(size).cast("bigint"))


def has_geoname(geoname_id: Column | str) -> Column:
    """A place id can be looked up: not null and not 0."""
    return F.coalesce(_col(geoname_id), F.lit(0)) != 0

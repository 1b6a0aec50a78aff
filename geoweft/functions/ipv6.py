"""IPv6 address and network expressions, built from native Spark functions.

Spark has no 128-bit integer, so an address is the text of its 32 lower-case
hexadecimal digits.  A network is its prefix length and the digits of its
first address up to that length (``ipv6_prefix``).

An address is eight groups of one to four hexadecimal digits; ``::`` stands,
at most once, for one or more zero groups, and the last two groups may be
written as a dotted quad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .address import DOTTED_QUAD, _quad_to_long

DIGITS = "0123456789abcdef"
NETWORK_PATTERN = r"^([^/]*)(?:/(12[0-8]|1[01][0-9]|[1-9]?[0-9]))?\z"
# The first digits of IPv4 addresses written as IPv6 (::ffff:0:0/96).
MAPPED_PREFIX = "0" * 20 + "ffff"


def _groups(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":"))


def _digits(groups: Column) -> Column:
    return F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), "")


def ipv6_to_hex(ip: Column | str) -> Column:
    """Address text to its 32 hexadecimal digits, null when not a valid IPv6 address."""
    text = F.lower(F.col(ip) if isinstance(ip, str) else ip)
    quad = F.regexp_extract(text, rf":({DOTTED_QUAD})\z", 1)
    low = F.lpad(F.lower(F.hex(_quad_to_long(quad))), 8, "0")
    head = F.substr(text, F.lit(1), F.length(text) - F.length(quad))
    text = F.when(quad == "", text).otherwise(F.concat(head, F.substr(low, F.lit(1), F.lit(4)), F.lit(":"), F.substr(low, F.lit(5), F.lit(4))))
    halves = F.split(text, "::")
    left, right = _groups(F.get(halves, 0)), _groups(F.coalesce(F.get(halves, 1), F.lit("")))
    n = F.size(left) + F.size(right)
    valid = F.forall(F.concat(left, right), lambda g: g.rlike(r"^[0-9a-f]{1,4}\z"))
    valid = valid & (((F.size(halves) == 1) & (n == 8)) | ((F.size(halves) == 2) & (n < 8)))
    return F.when(valid, F.concat(_digits(left), F.repeat(F.lit("0000"), 8 - n), _digits(right)))


def ipv6_prefix(digits: Column, prefix_len: Column) -> Column:
    """The first ``prefix_len`` bits of an address as hexadecimal digits, the last one with its other bits cleared."""
    whole = F.floor(prefix_len / 4).cast("int")
    size = F.element_at(F.array(*[F.lit(n) for n in (16, 8, 4, 2)]), F.pmod(prefix_len, F.lit(4)) + 1)
    last = F.instr(F.lit(DIGITS), F.substr(digits, whole + 1, F.lit(1))) - 1
    cleared = F.substr(F.lit(DIGITS), last - F.pmod(last, size) + 1, F.lit(1))
    return F.concat(F.substr(digits, F.lit(1), whole), F.when(size == 16, "").otherwise(cleared))


def add_ipv6_network(df, network: str = "network"):
    """Add ``prefix_len`` and ``prefix`` parsed from ``network``; both null when malformed."""
    digits = ipv6_to_hex(F.regexp_extract(F.col(network), NETWORK_PATTERN, 1))
    length = F.regexp_extract(F.col(network), NETWORK_PATTERN, 2)
    df = df.withColumn("_digits", digits).withColumn("_len", F.when(length == "", 128).otherwise(length.try_cast("int")))
    df = df.withColumn("prefix_len", F.when(F.col("_digits").isNotNull(), F.col("_len")))
    return df.withColumn("prefix", ipv6_prefix(F.col("_digits"), F.col("prefix_len"))).drop("_digits", "_len")

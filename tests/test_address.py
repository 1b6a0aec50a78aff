"""Address and network parsing against a plain-Python statement of the grammar."""

from __future__ import annotations

import ipaddress
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoweft.functions.address import add_address_column, add_cidr_columns, long_to_ipv4

OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
QUAD = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}"


def expected_address(text):
    if text is None:
        return None
    m = re.fullmatch(rf"(?:(?i:::ffff:))?({QUAD})", text)
    if not m or text.endswith("\n"):
        return None
    return int(ipaddress.IPv4Address(m.group(1)))


def expected_network(text):
    if text is None:
        return None
    m = re.fullmatch(rf"({QUAD})(?:/(3[0-2]|[12]?[0-9]))?", text)
    if not m or text.endswith("\n"):
        return None
    length = int(m.group(6)) if m.group(6) else 32
    net = ipaddress.IPv4Network(f"{m.group(1)}/{length}", strict=False)
    return length, int(net.network_address), int(net.broadcast_address), int(ipaddress.IPv4Address(m.group(1))) != int(net.network_address)


ODD_ADDRESSES = [
    "10.0.0.1", "0.0.0.0", "255.255.255.255", "::ffff:10.0.0.1", "::FFFF:10.0.0.1", "010.0.0.1", " 10.0.0.1",
    "10.0.0.1 ", "10.0.0.1\n", "10.0.1", "10.0.0.0.1", "256.1.1.1", "172.175.84.456", "2001:db8::1", "10.0.0.1/24",
    "１０.0.0.1", "", "+1.2.3.4", "1.2.3.-4", "a.b.c.d", None, "00.0.0.0", "1.2.3.04", "::ffff:", "::ffff:1.2.3",
]


def test_odd_addresses(spark):
    df = spark.createDataFrame([(t,) for t in ODD_ADDRESSES], "ip string")
    got = {r.ip: r.address for r in add_address_column(df).collect()}
    for t in ODD_ADDRESSES:
        assert got[t] == expected_address(t), t


octets = st.one_of(st.integers(0, 255).map(str), st.sampled_from(["00", "01", "256", "999", " 1", "1 ", ""]))
texts = st.builds(lambda a, b, c, d, pre: pre + ".".join([a, b, c, d]), octets, octets, octets, octets, st.sampled_from(["", "::ffff:", "::FfFf:", ":ffff:"]))


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_generated_addresses(spark, values):
    df = spark.createDataFrame([(t,) for t in values], "ip string")
    for r in add_address_column(df).collect():
        assert r.address == expected_address(r.ip), r.ip


ODD_NETWORKS = [
    "10.0.0.0/24", "10.0.0.128/25", "192.0.2.77/24", "255.255.255.255/32", "10.5.0.0/33", "198.51.100.7", "0.0.0.0/0",
    "10.0.0.0/08", " 10.0.0.0/24", "10.0.0.0/24 ", "", "n/a", "2001:db8::/48", None, "10.0.0.0/", "10.0.0/24", "1.2.3.4/32",
]


def test_odd_networks(spark):
    df = spark.createDataFrame([(t,) for t in ODD_NETWORKS], "network string")
    for r in add_cidr_columns(df).collect():
        exp = expected_network(r.network)
        if exp is None:
            assert (r.prefix_len, r.range_lo, r.range_hi, r.host_bits_set) == (None, None, None, None), r.network
        else:
            assert (r.prefix_len, r.range_lo, r.range_hi, r.host_bits_set) == exp, r.network


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=50))
def test_dotted_round_trip(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "a bigint").select("a", long_to_ipv4("a").alias("ip"))
    back = add_address_column(df).collect()
    for r in back:
        assert r.ip == str(ipaddress.IPv4Address(r.a))
        assert r.address == r.a


def test_null_dotted(spark):
    df = spark.createDataFrame([(None,)], "a bigint")
    assert df.select(long_to_ipv4("a").alias("x")).first().x is None
    assert df.select(F.lit(1)).count() == 1

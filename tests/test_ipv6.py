"""IPv6 parsing and first-block lookups against Python's ``ipaddress``; types of raw columns."""

from __future__ import annotations

import io
import ipaddress
import datetime as dt
import zipfile

import pytest

from geoweft.functions.address import ip_in_cidr
from geoweft.functions.ipv6 import ipv6_to_hex
from geoweft.plans.ipv6 import first_blocks, geolocate_ipv6_lookups
from geoweft.plans.raw_types import column_types, raw_column_type_drift

VALID = ["::", "::1", "1::", "2001:DB8::ff00:42:8329", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:1.2.3.4", "::ffff:9.8.7.6", "1::8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "64:ff9b::192.0.2.33"]
INVALID = ["", ":", ":::", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "1::2::3", "12345::", "::g", " ::1", "::1\n", "::1/64", "fe80::1%eth0", "1:2:3:4:5:6:7:1.2.3.4", "::1.2.3", "::256.1.1.1", "::01.2.3.4", "1.2.3.4", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:", "1:2:3:4::5:6:7:8", None]


def test_parsing(spark):
    df = spark.createDataFrame([(t,) for t in VALID + INVALID], "ip string")
    got = {r.ip: r.h for r in df.select("ip", ipv6_to_hex("ip").alias("h")).collect()}
    assert got == {t: f"{int(ipaddress.IPv6Address(t)):032x}" for t in VALID} | dict.fromkeys(INVALID)


def test_first_block_is_the_first_in_source_order(spark):
    networks = ["::/0", "2001:db8::/32", "2001:db8:8000::/33", "2001:db8::7/127", "2001:db8::6", "2001:DB8:1::f/45", "junk", "::/129", None]
    addresses = ["2001:db8::6", "2001:db8::7", "2001:db8:8000::1", "2001:db8:7::1", "2001:db8:9::", "ffff::"]
    for order in (1, -1):
        rows = [(order * i, n, i) for i, n in enumerate(networks)]
        blocks = spark.createDataFrame(rows, "ord bigint, network string, geoname_id bigint")
        asked = spark.createDataFrame([(f"{int(ipaddress.ip_address(a)):032x}",) for a in addresses], "address string")
        got = {r.address: r.geoname_id for r in first_blocks(asked, blocks).collect()}
        nets = [(o, ipaddress.ip_network(n, strict=False), g) for o, n, g in rows if g < 6]
        expected = {f"{int(a):032x}": min((o, g) for o, n, g in nets if a in n)[1] for a in map(ipaddress.ip_address, addresses)}
        assert got == expected


def test_containment_of_a_column(spark):
    rows = [("10.1.2.3", "10.9.9.9/8", True), ("::ffff:10.1.2.3", "10.1.2.3", True), ("11.0.0.0", "10.0.0.0/8", False), (None, "0.0.0.0/0", False), ("1.2.3.4", None, False), ("1.2.3.4", "1.2.3.4/33", False)]
    df = spark.createDataFrame(rows, "ip string, network string, inside boolean")
    assert df.filter(ip_in_cidr("ip", "network") != df["inside"]).count() == 0


def _archive(members: dict[str, str]) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in members.items():
            z.writestr(f"X/{name}", text)
    return bytearray(out.getvalue())


@pytest.fixture(scope="module")
def releases(spark, tmp_path_factory):
    """Three releases made up for the test; the newest lacks German places."""
    places = "geoname_id,continent_name,country_name,subdivision_1_name,city_name\n5,E,C,,Town\n"
    v6 = "network,geoname_id\n2001:db8::/32,5\n2001:db9::/32,6\n2001:dba::/32,null\n"
    first = {"A-Blocks-IPv4.csv": 'a,b,c,d\n1,+2,"",x\n007,2.5e1,1,null\n,,,\n', "A-Locations-de.csv": places, "A-Blocks-IPv6.csv": v6}
    second = {"A-Blocks-IPv4.csv": "e,b,a\n1,99999999999999999999,\n", "A-Locations-de.csv": places, "A-Blocks-IPv6.csv": v6}
    third = {"A-Blocks-IPv6.csv": "network,geoname_id\n::/0,5\n"}
    rows = [(i, f"r{i}", dt.date(2026, 1, i), "X", _archive(m)) for i, m in enumerate((first, second, third), 1)]
    root = str(tmp_path_factory.mktemp("releases"))
    schema = "archive_id bigint, archive_name string, release_date date, edition string, content binary"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/release_archives.parquet")
    ips = ["2001:DB8::1", "2001:db9::1", "2001:dba::1", "2001:dbb::1", "::ffff:1.2.3.4", "1.2.3.4", None, "2001:db8::1"]
    spark.createDataFrame(list(enumerate(ips)), "request_id bigint, ip string").write.mode("overwrite").parquet(f"{root}/ip_lookups.parquet")
    return root


def test_lookups_use_the_newest_whole_release(spark, releases):
    got = {r.request_id: (r.status, r.subdivision_1_name, r.city_name) for r in geolocate_ipv6_lookups(spark, releases).collect()}
    missing = ("not found", "not found")
    assert got == {0: ("found", None, "Town"), 1: ("no_location", None, None), 2: ("no_geoname", *missing), 3: ("no_block", *missing), 7: ("found", None, "Town")}


def test_raw_column_types(spark, releases):
    drift = raw_column_type_drift(spark, releases).filter("dataset = 'ipv4'").collect()
    got = {(r.release_date.day, r.column_name): (r.inferred_type, r.previous_type, r.filled) for r in drift}
    assert got == {
        (1, "a"): ("bigint", None, 2), (1, "b"): ("double", None, 2), (1, "c"): ("string", None, 2), (1, "d"): ("string", None, 1),
        (2, "a"): ("string", "bigint", 0), (2, "b"): ("double", "double", 1), (2, "c"): (None, "string", 0), (2, "d"): (None, "string", 0),
        (2, "e"): ("bigint", None, 1),
    }
    assert column_types(spark.read.parquet(f"{releases}/release_archives.parquet").limit(0)).count() == 0

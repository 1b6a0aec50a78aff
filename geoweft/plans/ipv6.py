"""Lookups of IPv6 clients, answered from the IPv6 block files of the vendor's releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import has_geoname
from ..functions.ipv6 import MAPPED_PREFIX, add_ipv6_network, ipv6_prefix, ipv6_to_hex
from ..operators.joins import lookup_join
from ..operators.lookup import FOUND, NO_BLOCK, NO_GEONAME, NO_LOCATION, NOT_FOUND
from ..operators.places import first_places
from ..operators.ranges import materialize, prefix_lengths
from ..sources import archives as A
from ..sources.tables import NAME_COLUMNS, PLACE_TYPES, read_archives, read_lookups
from .ingest import PLACES_SUFFIX, member_rows

BLOCKS_SUFFIX = "-Blocks-IPv6.csv"


def newest_release(archives: DataFrame) -> DataFrame:
    """The archives of the newest release date whose archives all have IPv6 blocks and German places."""
    has = [F.max(F.col("member").endswith(suffix)).alias(name) for suffix, name in ((BLOCKS_SUFFIX, "_b"), (PLACES_SUFFIX, "_p"))]
    heads = A.member_heads(archives).groupBy("archive_id").agg(*has)
    whole = archives.select("archive_id", "release_date").join(heads, "archive_id", "left")
    whole = whole.groupBy("release_date").agg(F.min(F.coalesce(F.col("_b") & F.col("_p"), F.lit(False))).alias("whole"))
    newest = whole.filter("whole").agg(F.max("release_date")).first()[0]
    return archives.filter(F.col("release_date") == F.lit(newest))


def first_blocks(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """The first block (lowest ``ord``) containing each distinct ``address``: ``address, ord, geoname_id``.

    An address lies in one network of each prefix length, so containment is
    an equi-join on the address cut to every length present (129 at most).
    """
    networks = add_ipv6_network(blocks).filter(F.col("prefix_len").isNotNull())
    networks = networks.groupBy("prefix_len", "prefix").agg(F.min(F.struct("ord", "geoname_id")).alias("block"))
    networks = materialize(networks)
    lengths = F.array(*[F.lit(n) for n in prefix_lengths(networks)]).cast("array<int>")
    probes = addresses.withColumn("prefix_len", F.explode(lengths))
    probes = probes.withColumn("prefix", ipv6_prefix(F.col("address"), F.col("prefix_len")))
    hits = lookup_join(probes, networks, ["prefix_len", "prefix"], "inner")
    return hits.groupBy("address").agg(F.min("block").alias("block")).select("address", "block.*")


def geolocate_ipv6_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Every lookup of an IPv6 address with its status and names; mapped IPv4 addresses are left out."""
    release = newest_release(read_archives(spark, root))
    blocks = member_rows(release, BLOCKS_SUFFIX, ["network", "geoname_id"], {"network": "string", "geoname_id": "bigint"})
    places = first_places(member_rows(release, PLACES_SUFFIX, ["geoname_id", *NAME_COLUMNS], PLACE_TYPES), [], ["ord", *NAME_COLUMNS])
    lookups = read_lookups(spark, root).filter(F.col("ip").contains(":")).select("request_id", ipv6_to_hex("ip").alias("address"))
    lookups = lookups.filter(F.col("address").isNotNull() & ~F.col("address").startswith(MAPPED_PREFIX))
    winners = first_blocks(lookups.select("address").distinct(), blocks)
    winners = winners.withColumn("geoname_id", F.when(has_geoname("geoname_id"), F.col("geoname_id")))
    answers = lookup_join(winners, places, ["geoname_id"], "left")
    answered = lookup_join(lookups, answers, ["address"], "left")
    status = (
        F.when(F.col("ord").isNull(), NO_BLOCK)
        .when(F.col("geoname_id").isNull(), NO_GEONAME)
        .when(F.col("place").isNull(), NO_LOCATION)
        .otherwise(FOUND)
    )
    known = F.col("status").isin(FOUND, NO_LOCATION)
    names = [F.when(known, F.col(f"place.{c}")).otherwise(NOT_FOUND).alias(c) for c in NAME_COLUMNS]
    return answered.withColumn("status", status).select("request_id", "address", "status", *names)

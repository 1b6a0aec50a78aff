"""Jobs comparing and merging snapshots over time.

A range (or place id) is represented on each date by its lowest-ord row.
Snapshot sequences are the sorted distinct dates of a table: a small list
(one entry per delivered day) that is fetched to the driver and broadcast
back as a tiny date table.  Everything per range or per id is a join or
aggregation.  Histories and the place dimension are kept up to date: a run
applies only the snapshots that its target lacks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import add_address_column, canonical_network
from ..functions.geo import haversine_km
from ..operators.lookup import NO_SNAPSHOT, NOT_FOUND, answer_index, geolocate, index_pieces
from ..operators.places import complete_dates, first_places
from ..operators.ranges import materialize, parse_blocks
from ..operators.store import file_signature, reuse
from ..session import work_folder
from ..sources.files import complete_curated_dates, mark_date
from ..sources.tables import BLOCKS, DEFAULT_LOCALE, NAME_COLUMNS, PLACES, as_date, on_date, read_blocks, read_lookups, read_places, table_path
from ..functions.timeparts import utc_day
from .common import two_newest

BLOCK_VALUES = ["geoname_id", "latitude", "longitude", "accuracy_radius"]


def block_representatives(blocks: DataFrame) -> DataFrame:
    """One row per snapshot date and well-formed range: canonical ``network`` and the lowest-ord row's values."""
    b = parse_blocks(blocks).filter(F.col("range_lo").isNotNull())
    rep = b.groupBy("snapshot_date", "range_lo", "prefix_len").agg(
        F.min(F.struct("ord", *BLOCK_VALUES)).alias("r")
    )
    return rep.select(
        "snapshot_date",
        "range_lo",
        "prefix_len",
        canonical_network("range_lo", "prefix_len").alias("network"),
        *[F.col(f"r.{c}").alias(c) for c in ["ord", *BLOCK_VALUES]],
    )


def place_representatives(places: DataFrame) -> DataFrame:
    """One row per snapshot date, locale and id: the lowest-ord row's names."""
    fp = first_places(places, fields=["ord", *NAME_COLUMNS, "country_iso_code"])
    return fp.select(
        "snapshot_date", "locale_code", "geoname_id", *[F.col(f"place.{c}").alias(c) for c in ["ord", *NAME_COLUMNS, "country_iso_code"]]
    )


def _differs(cols: list[str], a: str = "_a", b: str = "_b") -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"{c}{a}").eqNullSafe(F.col(f"{c}{b}"))
    return out


def blocks_snapshot_diff(spark: SparkSession, root: str, date_a=None, date_b=None) -> DataFrame:
    """Ranges added, removed or changed (place, coordinates, accuracy) between two block snapshots."""
    blocks = read_blocks(spark, root)
    if date_a is None or date_b is None:
        date_a, date_b = two_newest(blocks)
    reps = block_representatives(blocks.filter(F.col("snapshot_date").isin(as_date(date_a), as_date(date_b))))
    a = reps.filter(F.col("snapshot_date") == as_date(date_a)).select(
        "range_lo", "prefix_len", "network", *[F.col(c).alias(f"{c}_a") for c in BLOCK_VALUES], F.lit(True).alias("_in_a")
    )
    b = reps.filter(F.col("snapshot_date") == as_date(date_b)).select(
        "range_lo", "prefix_len", F.col("network").alias("_net_b"), *[F.col(c).alias(f"{c}_b") for c in BLOCK_VALUES], F.lit(True).alias("_in_b")
    )
    j = a.join(b, ["range_lo", "prefix_len"], "full")
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("added"))
        .when(F.col("_in_b").isNull(), F.lit("removed"))
        .when(_differs(BLOCK_VALUES), F.lit("changed"))
    )
    out = j.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(
        F.coalesce("network", "_net_b").alias("network"),
        "change",
        "geoname_id_a",
        "geoname_id_b",
        "latitude_a",
        "latitude_b",
        "longitude_a",
        "longitude_b",
    )


def places_snapshot_diff(spark: SparkSession, root: str, date_a=None, date_b=None, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Place ids added, withdrawn or renamed between two snapshots of one locale."""
    places = read_places(spark, root).filter(F.col("locale_code") == locale)
    if date_a is None or date_b is None:
        date_a, date_b = two_newest(places)
    reps = place_representatives(places.filter(F.col("snapshot_date").isin(as_date(date_a), as_date(date_b))))
    a = reps.filter(F.col("snapshot_date") == as_date(date_a)).select(
        "geoname_id", *[F.col(c).alias(f"{c}_a") for c in NAME_COLUMNS], F.lit(True).alias("_in_a")
    )
    b = reps.filter(F.col("snapshot_date") == as_date(date_b)).select(
        "geoname_id", *[F.col(c).alias(f"{c}_b") for c in NAME_COLUMNS], F.lit(True).alias("_in_b")
    )
    j = a.join(b, "geoname_id", "full")
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("added"))
        .when(F.col("_in_b").isNull(), F.lit("removed"))
        .when(_differs(NAME_COLUMNS), F.lit("changed"))
    )
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select("geoname_id", "change", "city_name_a", "city_name_b")


def apply_dates(spark: SparkSession, table: DataFrame, target: str, apply: Callable[[dt.date | None, dt.date], None]) -> dt.date | None:
    """Bring ``target`` up to date with the snapshot dates of ``table``; returns the newest date applied.

    ``apply(previous, date)`` stores the state after ``date`` from the state
    after ``previous``.  Dates already applied are left alone.  A date that
    arrives late is applied in its place, and those after it once more.
    """
    dates = {r[0] for r in table.select("snapshot_date").distinct().collect()}
    applied = complete_curated_dates(spark, target)
    missing = dates - set(applied)
    if missing:
        again = [d for d in applied if d > min(missing)]
        if not dates.issuperset(again):
            raise ValueError(f"{min(missing)} arrived late, and later snapshots are no longer there to apply again")
        for d in again:
            mark_date(spark, target, d, False, None)
        applied = [d for d in applied if d < min(missing)]
        for d in sorted(missing.union(again)):
            apply(applied[-1] if applied else None, d)
            mark_date(spark, target, d, True, None)
            applied.append(d)
    return applied[-1] if applied else None


def interval_changes(current: DataFrame, snapshot: DataFrame, date: dt.date, keys: list[str], values: list[str]) -> DataFrame:
    """Intervals open after the snapshot of ``date`` (``valid_to`` null) and those that it closes.

    ``current`` holds the intervals open before it, ``snapshot`` one row per key.
    """
    old = current.select(*keys, F.struct("valid_from", *values).alias("_old"))
    new = snapshot.select(*keys, F.struct(*values).alias("_new"))
    d = F.lit(date).cast("date")
    held = F.struct(*[F.col(f"_old.{v}").alias(v) for v in values])
    same = F.col("_old").isNotNull() & F.col("_new").isNotNull() & held.eqNullSafe(F.col("_new"))

    def interval(valid_from: Column, valid_to: Column, side: str) -> Column:
        return F.struct(valid_from.alias("valid_from"), valid_to.cast("date").alias("valid_to"), *[F.col(f"{side}.{v}").alias(v) for v in values])

    closed = F.when(F.col("_old").isNotNull() & ~same, interval(F.col("_old.valid_from"), d, "_old"))
    opened = F.when(F.col("_new").isNotNull(), interval(F.when(same, F.col("_old.valid_from")).otherwise(d), F.lit(None), "_new"))
    both = old.join(new, keys, "full").select(*keys, F.explode(F.array_compact(F.array(closed, opened))).alias("_i"))
    return both.select(*keys, "_i.*")


def extend_history(
    table: DataFrame, representatives: Callable[[DataFrame], DataFrame], keys: list[str], values: list[str], target: str
) -> DataFrame:
    """Validity intervals of the snapshots in ``table``, kept in ``target``.

    A key has one interval per maximal run of consecutive snapshots in which
    it is present with the same values; ``valid_to`` is the next snapshot date
    after the run, null if the run reaches the newest one.  Each date stores
    the intervals it closed and those open after it, so a new snapshot is
    only compared with the open ones, and closed ones are never written again.
    """
    spark = table.sparkSession
    types = dict(representatives(table).select(*keys, *values).dtypes)
    columns = {**{k: types[k] for k in keys}, "valid_from": "date", "valid_to": "date", **{v: types[v] for v in values}}
    stored = spark.read.schema(", ".join(f"{c} {t}" for c, t in {**columns, "as_of": "date"}.items()))
    path = f"{target.rstrip('/')}/intervals"

    def apply(previous: dt.date | None, date: dt.date) -> None:
        current = stored.parquet(path) if previous else spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns.items()))
        if previous:
            current = current.filter((F.col("as_of") == F.lit(previous)) & F.col("valid_to").isNull())
        changes = interval_changes(current, representatives(on_date(table, date)), date, keys, values)
        changes.write.mode("overwrite").parquet(f"{path}/as_of={date.isoformat()}")

    newest = apply_dates(spark, table, target, apply)
    if newest is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns.items()))
    return stored.parquet(path).filter(F.col("valid_to").isNotNull() | (F.col("as_of") == F.lit(newest))).drop("as_of")


def block_history_intervals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validity intervals of every block range over all snapshots, extended by those that ``target`` lacks."""
    target = target or work_folder(spark, "block_history")
    return extend_history(read_blocks(spark, root), block_representatives, ["network"], ["geoname_id", "latitude", "longitude"], target)


def place_history_intervals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validity intervals of every place id and locale over all snapshots, extended by those that ``target`` lacks."""
    target = target or work_folder(spark, "place_history")
    return extend_history(read_places(spark, root), place_representatives, ["geoname_id", "locale_code"], NAME_COLUMNS, target)


DIMENSION_SCHEMA = (
    "geoname_id bigint, locale_code string, continent_name string, country_name string, "
    "subdivision_1_name string, city_name string, first_seen date, last_changed date"
)


def apply_place_snapshot(current: DataFrame, snapshot: DataFrame, date: dt.date) -> DataFrame:
    """Merge one snapshot into the place dimension by key (geoname_id, locale_code).

    For each locale in the snapshot the table afterwards holds exactly the
    snapshot's ids: new keys are inserted, keys with other names (exact text,
    null-safe) updated, absent keys deleted.  Other locales are untouched.
    Reapplying the same snapshot changes nothing.
    """
    reps = place_representatives(snapshot).select("geoname_id", "locale_code", *NAME_COLUMNS)
    locales = snapshot.select("locale_code").distinct()
    touched = current.join(locales, "locale_code", "left_semi")
    untouched = current.join(locales, "locale_code", "left_anti")
    old = touched.select(
        "geoname_id", "locale_code", *[F.col(c).alias(f"{c}_old") for c in NAME_COLUMNS], "first_seen", "last_changed"
    )
    j = reps.join(old, ["geoname_id", "locale_code"], "left")
    existed = F.col("first_seen").isNotNull()
    changed = F.lit(False)
    for c in NAME_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"{c}_old"))
    d = F.lit(date).cast("date")
    merged = j.select(
        "geoname_id",
        "locale_code",
        *NAME_COLUMNS,
        F.when(existed, F.col("first_seen")).otherwise(d).alias("first_seen"),
        F.when(existed & ~changed, F.col("last_changed")).otherwise(d).alias("last_changed"),
    )
    return merged.unionByName(untouched.select(*merged.columns))


def merge_place_dimension(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the place snapshots that the dimension table in ``target`` lacks, in date order, and return it.

    The table is stored once per applied date; snapshots already applied
    change nothing.
    """
    target = (target or work_folder(spark, "place_dimension")).rstrip("/")
    places = read_places(spark, root).filter(F.col("geoname_id").isNotNull())

    def version(date: dt.date | None) -> DataFrame:
        if date is None:
            return spark.createDataFrame([], DIMENSION_SCHEMA)
        return spark.read.schema(DIMENSION_SCHEMA).parquet(f"{target}/dimension/as_of={date.isoformat()}")

    def apply(previous: dt.date | None, date: dt.date) -> None:
        merged = apply_place_snapshot(version(previous), on_date(places, date), date)
        merged.write.mode("overwrite").parquet(f"{target}/dimension/as_of={date.isoformat()}")

    return version(apply_dates(spark, places, target, apply))


def _consecutive_pairs(spark: SparkSession, df: DataFrame) -> DataFrame:
    dates = sorted(r[0] for r in df.select("snapshot_date").distinct().collect())
    rows = list(zip(dates[:-1], dates[1:]))
    return F.broadcast(spark.createDataFrame(rows, "date_from date, date_to date"))


def block_country_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ranges whose country changed between consecutive block snapshots."""
    blocks = read_blocks(spark, root)
    places = read_places(spark, root).filter(F.col("locale_code") == DEFAULT_LOCALE)
    block_dates = sorted(r[0] for r in blocks.select("snapshot_date").distinct().collect())
    place_dates = sorted(r[0] for r in places.select("snapshot_date").distinct().collect())
    # Latest place date not after each block date (two short date lists).
    mapping = [(bd, max((pd for pd in place_dates if pd <= bd), default=None)) for bd in block_dates]
    date_map = F.broadcast(spark.createDataFrame(mapping, "snapshot_date date, place_date date"))
    reps = block_representatives(blocks).join(date_map, "snapshot_date")
    fp = first_places(places, group_cols=["snapshot_date"], fields=["ord", "country_iso_code"]).select(
        F.col("snapshot_date").alias("place_date"), "geoname_id", F.col("place.country_iso_code").alias("country")
    )
    with_country = reps.join(fp, ["place_date", "geoname_id"], "left").select("snapshot_date", "range_lo", "prefix_len", "network", "country")
    pairs = _consecutive_pairs(spark, blocks)
    before = with_country.join(pairs, with_country["snapshot_date"] == pairs["date_from"]).select(
        "range_lo", "prefix_len", "network", "date_from", "date_to", F.col("country").alias("country_before")
    )
    after = with_country.select(
        "range_lo", "prefix_len", F.col("snapshot_date").alias("date_to"), F.col("country").alias("country_after")
    )
    j = before.join(after, ["range_lo", "prefix_len", "date_to"], "inner")
    return j.filter(~F.col("country_before").eqNullSafe(F.col("country_after"))).select(
        "network", "date_from", "date_to", "country_before", "country_after"
    )


def block_coordinate_moves(spark: SparkSession, root: str, max_km: float = 50.0) -> DataFrame:
    """Ranges whose coordinates moved more than ``max_km`` between consecutive snapshots."""
    blocks = read_blocks(spark, root)
    reps = block_representatives(blocks).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pairs = _consecutive_pairs(spark, blocks)
    before = reps.join(pairs, reps["snapshot_date"] == pairs["date_from"]).select(
        "range_lo", "prefix_len", "network", "date_from", "date_to", F.col("latitude").alias("_lat0"), F.col("longitude").alias("_lon0")
    )
    after = reps.select("range_lo", "prefix_len", F.col("snapshot_date").alias("date_to"), F.col("latitude").alias("_lat1"), F.col("longitude").alias("_lon1"))
    j = before.join(after, ["range_lo", "prefix_len", "date_to"], "inner")
    j = j.withColumn("distance_km", haversine_km("_lat0", "_lon0", "_lat1", "_lon1"))
    return j.filter(F.col("distance_km") > max_km).select("network", "date_from", "date_to", "distance_km")


def pieces_for_dates(blocks: DataFrame, places: DataFrame, dates: list[dt.date], locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Stored answer-index pieces for several dates at once, keyed by ``snapshot_date``."""
    b = blocks.filter(F.col("snapshot_date").isin(dates)) if dates else blocks.filter(F.lit(False))
    p = places.filter(F.col("snapshot_date").isin(dates) & (F.col("locale_code") == locale)) if dates else places.filter(F.lit(False))
    fp = first_places(p, group_cols=["snapshot_date"])
    return materialize(index_pieces(answer_index(b, fp, ["snapshot_date"]), ["snapshot_date"]))


def refresh_impact(spark: SparkSession, root: str, date_a=None, date_b=None) -> DataFrame:
    """Looked-up addresses whose (status, city) answer differs between two snapshots."""
    blocks, places = read_blocks(spark, root), read_places(spark, root)
    if date_a is None or date_b is None:
        date_a, date_b = two_newest(complete_dates(blocks, places))
    da, db = as_date(date_a), as_date(date_b)
    pieces = pieces_for_dates(blocks, places, sorted({da, db}))
    lk = add_address_column(read_lookups(spark, root).select("ip")).filter(F.col("address").isNotNull())
    counts = lk.groupBy("address").agg(F.count(F.lit(1)).alias("lookups"))
    # Each address is asked under both dates.
    probes = counts.withColumn("snapshot_date", F.explode(F.array_distinct(F.array(F.lit(da), F.lit(db)))))
    ans = geolocate(probes, pieces, ["snapshot_date"]).select("address", "lookups", "snapshot_date", "status", "city_name")
    a = ans.filter(F.col("snapshot_date") == da).select("address", "lookups", F.col("status").alias("status_a"), F.col("city_name").alias("city_name_a"))
    b = ans.filter(F.col("snapshot_date") == db).select("address", F.col("status").alias("status_b"), F.col("city_name").alias("city_name_b"))
    j = a.join(b, "address")
    differs = ~F.col("status_a").eqNullSafe(F.col("status_b")) | ~F.col("city_name_a").eqNullSafe(F.col("city_name_b"))
    return j.filter(differs).select("address", "lookups", "status_a", "status_b", "city_name_a", "city_name_b")


def geolocate_point_in_time(spark: SparkSession, root: str, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Each lookup answered by the snapshot current on the UTC day it was made."""
    blocks, places = read_blocks(spark, root), read_places(spark, root)
    dates = sorted(r[0] for r in complete_dates(blocks, places, locale).collect())
    lookups = add_address_column(read_lookups(spark, root)).withColumn("_day", utc_day("event_time"))
    days = sorted(r[0] for r in lookups.select("_day").distinct().collect() if r[0] is not None)
    mapping = [(day, max((d for d in dates if d <= day), default=None)) for day in days]
    day_map = F.broadcast(spark.createDataFrame(mapping, "_day date, snapshot_date date"))
    probes = lookups.join(day_map, "_day", "left").drop("_day")
    key = ("pieces_for_dates", file_signature(table_path(root, BLOCKS)), file_signature(table_path(root, PLACES)), tuple(dates), locale)
    pieces = reuse(spark, key, lambda: pieces_for_dates(blocks, places, dates, locale))
    g = geolocate(probes, pieces, ["snapshot_date"])
    no_snap = F.col("snapshot_date").isNull()
    return g.select(
        "request_id",
        "snapshot_date",
        F.when(no_snap, F.lit(NO_SNAPSHOT)).otherwise(F.col("status")).alias("status"),
        F.when(no_snap, F.lit(NOT_FOUND)).otherwise(F.col("country_name")).alias("country_name"),
        F.when(no_snap, F.lit(NOT_FOUND)).otherwise(F.col("city_name")).alias("city_name"),
    )

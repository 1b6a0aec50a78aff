"""Ingestion jobs: release archives to raw dated files, cleaned tables and served tables.

The daily refresh unpacks every release archive, lands its Blocks-IPv4 and
German Locations members as raw CSV under ``<raw>/<dataset>/YYYY/MM/DD``,
cleans both datasets by name, and publishes curated Parquet tables
partitioned by snapshot date together with the block lookup index.  A date
is published only when every archive of that date has both members, and one
manifest written last switches readers to it, so they never see half a date.

The two cleaning jobs take the command-line arguments year, month,
day, source root, target and format: they read one landed day, keep the needed
columns, print a 20-row preview and overwrite the served table.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import add_address_column
from ..functions.timeparts import snapshot_parts
from ..operators.lookup import geolocate, index_pieces, with_answers
from ..operators.places import first_places
from ..operators.ranges import build_block_index, flatten_index, materialize
from ..session import work_folder
from ..sources import archives as A
from ..sources.files import land_snapshot, read_snapshot, write_curated
from ..sources.jdbc import read_jdbc, read_jdbc_by_value, table_row_count, write_jdbc
from ..sources.releases import Entry, Publication, complete_dates, known_dates, read_published
from ..sources.tables import (
    BLOCK_COLUMNS,
    BLOCK_TYPES,
    DEFAULT_LOCALE,
    NAME_COLUMNS,
    PLACE_COLUMNS,
    PLACE_TYPES,
    as_date,
    on_date,
    read_archives,
    read_blocks,
    read_lookups,
    read_places,
)
from .common import date_or_newest

SERVED_BLOCK_COLUMNS = ["network", "geoname_id", "latitude", "longitude"]
SERVED_PLACE_COLUMNS = ["geoname_id", *NAME_COLUMNS]
CURATED_BLOCK_COLUMNS = ["ord", *SERVED_BLOCK_COLUMNS]
CURATED_PLACE_COLUMNS = ["ord", *SERVED_PLACE_COLUMNS]
PLACES_SUFFIX = A.PLACES_SUFFIX_TEMPLATE.format(locale=DEFAULT_LOCALE)
# Embedded database used when no connection is given; visible to this process only.
LOCAL_DATABASE_URL = "jdbc:derby:memory:geoweft_served;create=true"


# -- archives ---------------------------------------------------------------


def extract_release_members(spark: SparkSession, root: str) -> DataFrame:
    """Every physical line of every member of every release archive, numbered from 1."""
    return A.member_lines(read_archives(spark, root))


def archive_checks(archives: DataFrame) -> DataFrame:
    """Per archive: member count, needed members present, and their headers complete."""
    heads = A.member_heads(archives)
    header = F.split(F.col("first_line"), ",")
    is_blocks = F.col("member").endswith(A.BLOCKS_SUFFIX)
    is_places = F.col("member").endswith(PLACES_SUFFIX)
    blocks_ok = is_blocks & (F.array_sort(header) == F.array_sort(F.array(*[F.lit(c) for c in BLOCK_COLUMNS])))
    places_ok = is_places & (F.array_sort(header) == F.array_sort(F.array(*[F.lit(c) for c in PLACE_COLUMNS])))
    per = heads.groupBy("archive_id").agg(
        F.count(F.lit(1)).cast("int").alias("members"),
        F.max(is_blocks).alias("has_blocks"),
        F.max(is_places).alias("has_places"),
        F.coalesce(F.max(blocks_ok), F.lit(False)).alias("blocks_header_ok"),
        F.coalesce(F.max(places_ok), F.lit(False)).alias("places_header_ok"),
    )
    out = archives.select("archive_id", "archive_name", "release_date").join(per, "archive_id", "left")
    return out.select(
        "archive_name",
        "release_date",
        F.coalesce("members", F.lit(0)).cast("int").alias("members"),
        F.coalesce("has_blocks", F.lit(False)).alias("has_blocks"),
        F.coalesce("has_places", F.lit(False)).alias("has_places"),
        F.coalesce("blocks_header_ok", F.lit(False)).alias("blocks_header_ok"),
        F.coalesce("places_header_ok", F.lit(False)).alias("places_header_ok"),
    ).withColumn("usable", F.col("has_blocks") & F.col("has_places") & F.col("blocks_header_ok") & F.col("places_header_ok"))


def validate_release_archives(spark: SparkSession, root: str) -> DataFrame:
    """Check every release archive before a refresh."""
    return archive_checks(read_archives(spark, root))


def parse_release_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed block rows of the Blocks-IPv4 members of all release archives."""
    rec = A.block_records(read_archives(spark, root))
    return rec.select("archive_name", "record_no", *BLOCK_COLUMNS)


def dataset_of(member: str) -> Column:
    """The raw dataset of a member, null for members that are not needed."""
    name = F.col(member)
    return F.when(name.endswith(A.BLOCKS_SUFFIX), "ipv4").when(name.endswith(PLACES_SUFFIX), "data")


def release_records(archives: DataFrame) -> DataFrame:
    """All records of all blocks and German places members, parsed once, with their dataset and archive columns."""
    records = A.raw_records(archives, (A.BLOCKS_SUFFIX, PLACES_SUFFIX)).withColumn("dataset", dataset_of("member"))
    return materialize(records.join(archives.select("archive_id", "release_date"), "archive_id"))


def release_members(records: DataFrame) -> DataFrame:
    """One row per member: its header, records, widest record and error, if it has one."""
    keys = ["archive_name", "archive_id", "release_date", "dataset", "member"]
    return records.groupBy(*keys).agg(
        F.max(F.when(F.col("record_no") == 0, F.col("fields"))).alias("header"),
        F.count(F.when(F.col("record_no") > 0, 1)).alias("records"),
        F.coalesce(F.max(F.size("fields")), F.lit(0)).alias("width"),
        F.max("error").alias("error"),
    )


def land_members(records: DataFrame, members: DataFrame, raw_root: str) -> DataFrame:
    """Land blocks and German places members by release date; returns what was landed.

    All columns of a member are written under its own header and every value
    as it stands, the text ``null`` included.  Records with more fields than
    the header get columns ``surplus_1``, ``surplus_2`` and so on.  Members of
    one date whose headers differ go to files of their own in that date's
    folder.  Only the release dates of ``records`` are replaced, and broken
    members are left out.
    """
    whole = members.filter(F.col("error").isNull() & F.col("header").isNotNull())
    kinds = whole.groupBy("dataset", "release_date", "header").agg(F.max("width").alias("width"))
    written = set()
    # One pass per date and distinct header; the driver holds the headers, not the records.
    for kind in kinds.orderBy("dataset", "release_date", "header").collect():
        header = [c or f"column_{i}" for i, c in enumerate(kind.header, start=1)]
        columns = header + [f"surplus_{i}" for i in range(1, kind.width - len(header) + 1)]
        same = (F.col("dataset") == kind.dataset) & (F.col("release_date") == F.lit(kind.release_date)) & (F.col("record_no") > 0)
        own = whole.filter(F.col("header").eqNullSafe(F.array(*[F.lit(c).cast("string") for c in kind.header])))
        rows = records.filter(same).join(own.select("archive_id", "member"), ["archive_id", "member"], "left_semi")
        rows = rows.orderBy("archive_id", "record_no").select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)])
        land_snapshot(rows, raw_root, kind.dataset, kind.release_date, append=(kind.dataset, kind.release_date) in written)
        written.add((kind.dataset, kind.release_date))
    return whole.withColumn("_p", snapshot_parts("release_date")).select(
        "archive_name",
        "dataset",
        F.concat_ws("/", F.lit(raw_root.rstrip("/")), "dataset", "_p.year", "_p.month", "_p.day").alias("path"),
        F.col("records").cast("bigint").alias("records"),
        F.size("header").alias("columns"),
    )


def land_raw_snapshot(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land every release's blocks and German places members as raw dated CSV folders."""
    records = release_records(read_archives(spark, root))
    return land_members(records, materialize(release_members(records)), raw_root or work_folder(spark, "raw"))


# -- cleaning jobs ----------------------------------------------------------


def clean_blocks(df: DataFrame, *also: str) -> DataFrame:
    """The served block columns (and ``also``), by name; no row dropped, values unchanged."""
    return df.select(*also, *SERVED_BLOCK_COLUMNS)


def clean_places(df: DataFrame) -> DataFrame:
    """The served place columns, by name; no row dropped, values unchanged."""
    return df.select(*SERVED_PLACE_COLUMNS)


def preview(df: DataFrame, n: int = 20, order_col: str = "ord") -> DataFrame:
    """The first ``n`` rows in source order (a top-n, not a full sort)."""
    if order_col in df.columns:
        return df.orderBy(order_col).limit(n)
    return df.limit(n)


def replace_served_table(df: DataFrame, target: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Overwrite a served table (a JDBC URL or a folder) and read it back."""
    spark = df.sparkSession
    if target.startswith("jdbc:"):
        write_jdbc(df, target, table, properties)
        return read_jdbc(spark, target, table, properties)
    path = f"{target.rstrip('/')}/{table}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _non_empty(df: DataFrame, what: str) -> DataFrame:
    if df.limit(1).count() == 0:
        raise ValueError(f"no rows for {what}")
    return df


def run_clean_job(rows: DataFrame, kind: str, target: str, properties: dict[str, str] | None = None, show: bool = True) -> DataFrame:
    """Clean one day's landed rows, print the preview and replace the served table."""
    rows = _non_empty(rows, f"the {kind} day")
    cleaned = clean_blocks(rows) if kind == "blocks" else clean_places(rows)
    if show:
        preview(rows.select(*(["ord"] if "ord" in rows.columns else []), *cleaned.columns)).select(*cleaned.columns).show(20, truncate=False)
    table = "ipv4_table" if kind == "blocks" else "data_table"
    return replace_served_table(cleaned, target, table, properties)


def clean_blocks_job(spark: SparkSession, root: str, date=None, target: str | None = None) -> DataFrame:
    """The blocks job over the landed block rows of one day; returns the served table."""
    d = date_or_newest(spark, root, date)
    target = target or work_folder(spark, "served")
    return run_clean_job(on_date(read_blocks(spark, root), d), "blocks", target)


def clean_places_job(spark: SparkSession, root: str, date=None, target: str | None = None) -> DataFrame:
    """The places job over the landed German place rows of one day; returns the served table."""
    d = date_or_newest(spark, root, date)
    target = target or work_folder(spark, "served")
    rows = on_date(read_places(spark, root), d).filter(F.col("locale_code") == DEFAULT_LOCALE)
    return run_clean_job(rows, "places", target)


def preview_cleaned(spark: SparkSession, root: str, date=None) -> DataFrame:
    """The first twenty cleaned block rows of a day in source order."""
    d = date_or_newest(spark, root, date)
    return preview(on_date(read_blocks(spark, root), d).select(*CURATED_BLOCK_COLUMNS))


def clean_job_main(argv: list[str] | None = None) -> int:
    """Command line of the cleaning jobs: ``blocks|places --year --month --day --source-root --target --format``."""
    parser = argparse.ArgumentParser(description="Clean one landed day and replace the served table.")
    parser.add_argument("kind", choices=["blocks", "places"])
    parser.add_argument("--year", required=True)
    parser.add_argument("--month", required=True)
    parser.add_argument("--day", required=True)
    parser.add_argument("--source-root", required=True, help="root of the dated raw folders")
    parser.add_argument("--target", required=True, help="JDBC URL or folder of the served tables")
    parser.add_argument("--format", default="csv", help="format and extension of the landed files")
    parser.add_argument("--user")
    parser.add_argument("--password")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clean-{args.kind}").getOrCreate()
    date = dt.date(int(args.year), int(args.month), int(args.day))
    dataset = "ipv4" if args.kind == "blocks" else "data"
    types = BLOCK_TYPES if args.kind == "blocks" else PLACE_TYPES
    rows = read_snapshot(spark, args.source_root, dataset, date, args.format, {"ord": "bigint", **types}, null_value=A.NULL_TOKEN, keep_order=True)
    if args.kind == "places":
        rows = rows.filter(F.col("locale_code") == DEFAULT_LOCALE)
    props = {k: v for k, v in (("user", args.user), ("password", args.password)) if v}
    run_clean_job(rows, args.kind, args.target, props)
    return 0


# -- curated publishing -----------------------------------------------------


def publish_snapshot(blocks: DataFrame, places: DataFrame, curated_root: str, date: dt.date) -> None:
    """Write curated blocks and places of one date, replacing only that date; empty input is an error."""
    d = as_date(date)
    b = _non_empty(on_date(blocks, d), f"blocks of {d}").select(*CURATED_BLOCK_COLUMNS, "snapshot_date")
    p = _non_empty(on_date(places, d), f"places of {d}")
    write_curated(b, curated_root, "blocks")
    write_curated(p.select(*CURATED_PLACE_COLUMNS, "snapshot_date"), curated_root, "places")


def curated_counts(spark: SparkSession, curated_root: str) -> DataFrame:
    root = curated_root.rstrip("/")
    parts = []
    for table in ("blocks", "places"):
        df = spark.read.parquet(f"{root}/{table}")
        parts.append(df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(table)))
    return parts[0].unionByName(parts[1]).select("table_name", "snapshot_date", "row_count")


def publish_curated_snapshot(spark: SparkSession, root: str, date=None, curated_root: str | None = None) -> DataFrame:
    """Publish cleaned blocks and places of a date as curated tables; returns row counts per date."""
    d = date_or_newest(spark, root, date)
    curated_root = curated_root or work_folder(spark, "curated")
    places = read_places(spark, root).filter(F.col("locale_code") == DEFAULT_LOCALE)
    publish_snapshot(read_blocks(spark, root), places, curated_root, d)
    return curated_counts(spark, curated_root)


# -- served database tables -------------------------------------------------


def export_served_tables(
    spark: SparkSession, root: str, date=None, url: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Replace the two served database tables with one day's cleaned rows; returns their row counts."""
    d = date_or_newest(spark, root, date)
    url = url or LOCAL_DATABASE_URL
    blocks = _non_empty(on_date(read_blocks(spark, root), d), "the blocks day")
    places = _non_empty(on_date(read_places(spark, root), d).filter(F.col("locale_code") == DEFAULT_LOCALE), "the places day")
    write_jdbc(clean_blocks(blocks), url, "ipv4_table", properties)
    write_jdbc(clean_places(places), url, "data_table", properties)
    rows = [(t, table_row_count(spark, url, t, properties)) for t in ("ipv4_table", "data_table")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def read_served_blocks(spark: SparkSession, url: str, table: str = "ipv4_table", properties=None, partitions: int = 4) -> DataFrame:
    """The served blocks table, as exported, read in ``partitions`` parallel slices of about equal size."""
    return read_jdbc_by_value(spark, url, table, "geoname_id", properties, partitions)


# -- daily refresh ----------------------------------------------------------


def release_summary(archives: DataFrame, members: DataFrame) -> DataFrame:
    """Per release date: archives, block and place records (null if a member is missing), completeness.

    A date is complete if all its archives have both members and can be read.
    """
    per = members.groupBy("archive_id").agg(
        F.sum(F.when(F.col("dataset") == "ipv4", F.col("records"))).alias("_b"),
        F.sum(F.when(F.col("dataset") == "data", F.col("records"))).alias("_p"),
        F.max(F.col("error").isNotNull()).alias("_broken"),
    )
    per = archives.select("archive_id", "release_date").join(per, "archive_id", "left")
    agg = per.groupBy(F.col("release_date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("archives"),
        F.sum("_b").alias("_brows"),
        F.sum("_p").alias("_prows"),
        F.min(F.col("_b").isNotNull()).alias("_all_b"),
        F.min(F.col("_p").isNotNull()).alias("_all_p"),
        F.max(F.coalesce("_broken", F.lit(False))).alias("_broken"),
    )
    return agg.select(
        "snapshot_date",
        "archives",
        F.when(F.col("_all_b"), F.col("_brows")).cast("bigint").alias("block_rows"),
        F.when(F.col("_all_p"), F.col("_prows")).cast("bigint").alias("place_rows"),
        (F.col("_all_b") & F.col("_all_p") & ~F.col("_broken")).alias("complete"),
    )


def archive_digests(archives: DataFrame) -> dict[dt.date, tuple[int, str]]:
    """Of every release date, the number of its archives and a digest of their ids, names and contents."""
    one = F.concat_ws(" ", F.col("archive_id").cast("string"), "archive_name", F.sha2("content", 256))
    dates = archives.groupBy("release_date").agg(F.count(F.lit(1)).alias("n"), F.sha2(F.concat_ws("\n", F.array_sort(F.collect_list(one))), 256).alias("digest"))
    return {r.release_date: (r.n, r.digest) for r in dates.collect()}


def dataset_rows(records: DataFrame, members: DataFrame, dataset: str, types: dict[str, str]) -> DataFrame:
    """Typed rows of one dataset by header name, with ``snapshot_date`` and their source order ``ord``."""
    rows = records.filter((F.col("dataset") == dataset) & (F.col("record_no") > 0))
    rows = rows.join(members.select("archive_id", "member", "header"), ["archive_id", "member"])

    def value(column: str) -> Column:
        text = F.get("fields", (F.array_position("header", F.lit(column)) - 1).cast("int"))
        text = F.when(text != A.NULL_TOKEN, text)
        return (text if types[column] == "string" else text.try_cast(types[column])).alias(column)

    return rows.select(source_order(), F.col("release_date").alias("snapshot_date"), *[value(c) for c in types])


def source_order() -> Column:
    """Archives of a date by id, then records by their number within the member."""
    return (F.col("archive_id") * F.lit(1 << 32) + F.col("record_no")).alias("ord")


def member_rows(archives: DataFrame, suffix: str, columns: list[str], types: dict[str, str]) -> DataFrame:
    """Typed records of the members ending with ``suffix``, with ``snapshot_date`` and their source order ``ord``."""
    rec = A.typed_records(A.member_records(archives, (suffix,), columns), columns, types)
    rec = rec.join(archives.select("archive_id", "release_date"), "archive_id")
    return rec.select("*", source_order(), F.col("release_date").alias("snapshot_date"))


def refresh(
    spark: SparkSession,
    archives: DataFrame,
    raw_root: str,
    curated_root: str,
    dates: list[dt.date] | None = None,
) -> DataFrame:
    """Refresh the given release dates (default: all) from ``archives``; returns the release summary.

    Every member is parsed once, and the block index is built once and gives
    the answer index too.  All tables of the run are written before one
    manifest switches its dates to them (see ``Publication``), so a refresh
    that stops halfway changes nothing for readers.  A date with an archive
    that is broken or whose members lack a needed column is not published; it
    is named in a warning, and the other dates go on.
    """
    if dates is not None:
        archives = archives.filter(F.col("release_date").isin(dates))
    digests = archive_digests(archives)
    records = release_records(archives)
    members = materialize(release_members(records))
    summary = materialize(release_summary(archives, members))
    land_members(records, members, raw_root)
    complete = {r.snapshot_date for r in summary.filter("complete").collect()} - set_aside(members)
    publication = Publication(curated_root)
    if complete:
        ready = records.filter(F.col("release_date").isin(sorted(complete)))
        blocks = materialize(dataset_rows(ready, members, "ipv4", BLOCK_TYPES))
        places = materialize(dataset_rows(ready, members, "data", PLACE_TYPES))
        publication.write(blocks.select(*CURATED_BLOCK_COLUMNS, "snapshot_date"), "blocks")
        publication.write(places.select(*CURATED_PLACE_COLUMNS, "snapshot_date"), "places")
        index = materialize(build_block_index(blocks))
        publication.write(flatten_index(index), "block_index")
        publication.write(index_pieces(with_answers(index, first_places(places, group_cols=["snapshot_date"]))), "answer_index")
    publication.switch(spark, {date: Entry(date in complete, n, digest) for date, (n, digest) in digests.items()})
    return summary


def set_aside(members: DataFrame) -> set[dt.date]:
    """Release dates with an archive that is broken or lacks needed columns; each such archive is named in a warning."""
    lacking = lambda columns: F.array_except(F.array(*[F.lit(c) for c in columns]), "header")
    missing = F.when(F.col("dataset") == "ipv4", lacking(BLOCK_COLUMNS)).when(F.col("dataset") == "data", lacking(PLACE_COLUMNS))
    faults = members.select("archive_name", "release_date", "error", missing.alias("missing"))
    faults = faults.filter(F.col("error").isNotNull() | (F.size("missing") > 0)).collect()
    for r in faults:
        warnings.warn(f"{r.archive_name}: {r.error or f'lacks columns {r.missing}'}; {r.release_date} is not published", stacklevel=3)
    return {r.release_date for r in faults}


def published_answers(spark: SparkSession, curated_root: str, date: dt.date | None = None) -> tuple[dt.date, DataFrame]:
    """The stored answer index of ``date``, by default the newest complete one, and that date."""
    date = as_date(date) if date is not None else max(complete_dates(spark, curated_root), default=None)
    if date is None:
        raise ValueError(f"no date is complete in {curated_root}")
    return date, read_published(spark, curated_root, "answer_index", [date]).drop("snapshot_date")


def geolocate_from_releases(
    spark: SparkSession, root: str, raw_root: str | None = None, curated_root: str | None = None
) -> DataFrame:
    """Publish releases that are new to ``curated_root``, then answer every lookup from what is published.

    A date is refreshed if it is unknown there or the digest of its archives
    changed; otherwise nothing is built again.
    """
    raw_root = raw_root or work_folder(spark, "raw")
    curated_root = curated_root or work_folder(spark, "curated")
    archives = read_archives(spark, root)
    known = known_dates(spark, curated_root)
    new = [d for d, (_, digest) in archive_digests(archives).items() if d not in known or known[d].digest != digest]
    if new:
        refresh(spark, archives, raw_root, curated_root, new)
    date, pieces = published_answers(spark, curated_root)
    answers = geolocate(add_address_column(read_lookups(spark, root)), pieces)
    return answers.select("request_id", "ip", F.lit(date).alias("snapshot_date"), F.col("block_network").alias("network"), "status", *NAME_COLUMNS)


def refresh_snapshot(spark: SparkSession, root: str, raw_root: str | None = None, curated_root: str | None = None) -> DataFrame:
    """The daily refresh over every release archive of the table folder."""
    raw_root = raw_root or work_folder(spark, "raw")
    curated_root = curated_root or work_folder(spark, "curated")
    return refresh(spark, read_archives(spark, root), raw_root, curated_root)


def refresh_main(argv: list[str] | None = None) -> int:
    """Command line of the daily refresh: ``--date --archives --raw-root --curated-root``."""
    parser = argparse.ArgumentParser(description="Refresh raw and curated geolocation tables for one release date.")
    parser.add_argument("--date", required=True, help="release date to refresh, YYYY-MM-DD")
    parser.add_argument("--archives", required=True, help="folder of the release_archives table")
    parser.add_argument("--raw-root", required=True)
    parser.add_argument("--curated-root", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("geolocation-refresh").getOrCreate()
    summary = refresh(spark, read_archives(spark, args.archives), args.raw_root, args.curated_root, [as_date(args.date)])
    summary.show(truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    """``refresh ...`` runs the daily refresh; ``clean blocks|places ...`` runs a cleaning job."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] == "refresh":
        return refresh_main(argv[1:])
    if argv and argv[0] == "clean":
        return clean_job_main(argv[1:])
    print("usage: refresh --date D --archives DIR --raw-root DIR --curated-root DIR | clean blocks|places --year Y --month M --day D --source-root DIR --target T", file=sys.stderr)
    return 2


if __name__ == "__main__":
    sys.exit(main())

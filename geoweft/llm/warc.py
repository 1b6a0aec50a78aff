"""Web archives: writing pages as WARC files, one gzip member per record, with an offset index.

Spark writes the records of a task as one gzip stream, which no reader can
enter in the middle.  The normaliser inflates each such file once, writes
every record again as a member of its own and returns where it lies, so that
single records can be read by offset.  All three steps work file by file in
the tasks; a repeated task writes a new file, and the index only names files
of tasks that succeeded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from ..session import ship_package, work_folder

RECORDS_PER_FILE = 20_000
WARC_DATE = "2000-01-01T00:00:00Z"
_NAME = "urn:x-page:"
_END = "\r\n\r\n"


@arrow_udf(StringType())
def _base32(digests: pa.Array) -> pa.Array:
    return pa.array([base64.b32encode(bytes.fromhex(d.as_py())).decode() for d in digests], pa.string())


def _fields(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"\r\n{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields]
    return F.concat(*[F.coalesce(x, F.lit("")) for x in lines])


def warc_records(pages: DataFrame, date: str = WARC_DATE, min_bytes: int = 0) -> DataFrame:
    """``record``: the text of a WARC record per page (page_id, url, html), without the line ends that close it.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with
    the smallest page_id is a response and the others are revisits that refer
    to it.  Revisits keep the HTTP head but not the payload.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.regexp_replace("url", r"[\s\x00-\x1f]+", "%20").alias("url"), body.alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.encode("html", "UTF-8")))
    copies = pages.select(F.col("page_id").cast("long"), body.alias("html")).select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("sha1"))
    copies = copies.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter(F.col("n") > 1).drop("n")
    size = F.octet_length("html")
    rows = rows.join(copies, "sha1", "left").withColumn("size", size).withColumn("digest", _base32("sha1"))
    again = F.coalesce((size >= min_bytes) & ~F.col("first").eqNullSafe(F.col("page_id")), F.lit(False)) & F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK"), _fields(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size").cast("string"))), F.lit(_END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    name = lambda c: F.concat(F.lit(f"<{_NAME}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    head = _fields(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("page_id")),
        ("WARC-Refers-To", F.when(again, name("first"))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("_block").cast("string")),
    )
    return rows.withColumn("_block", block).select(F.concat(F.lit("WARC/1.1"), head, F.lit(_END), F.col("_block")).alias("record"))


def write_streams(records: DataFrame, folder: str, per_file: int = RECORDS_PER_FILE) -> None:
    """Write records as WARC files that are a single gzip stream each."""
    records.write.option("compression", "gzip").option("lineSep", _END).option("maxRecordsPerFile", per_file).text(folder)


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and inner path of a path as Spark names it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    path = re.sub("^s3[an]:", "s3:", path)
    return pyarrow.fs.FileSystem.from_uri(path)


def split_members(spark: SparkSession, streams: str, folder: str) -> DataFrame:
    """Rewrite each WARC file in ``streams`` into ``folder`` with a gzip member per record.

    Returns the offset index: archive, offset, size, record_id and record_type.
    A file is read as a stream, a record at a time.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inner = _open(path)
                archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                target, place = _open(archive)
                target.create_dir(place.rpartition("/")[0])
                rows, offset = [], 0
                with system.open_input_stream(inner, compression=None) as raw, target.open_output_stream(place, compression=None) as out:
                    stream = gzip.GzipFile(fileobj=raw)
                    while True:
                        lines = []
                        while (line := stream.readline()) not in (b"\r\n", b""):
                            lines.append(line)
                        if not lines:
                            break
                        fields = {k.lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in lines)}
                        block = stream.read(int(fields["content-length"]) + len(_END))
                        member = gzip.compress(b"".join(lines) + b"\r\n" + block, 6, mtime=0)
                        out.write(member)
                        rows.append((archive, offset, len(member), fields["warc-record-id"], fields["warc-type"]))
                        offset += len(member)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["archive", "offset", "size", "record_id", "record_type"])

    files = spark.read.format("binaryFile").load(streams).select("path")
    return files.mapInArrow(run, "archive string, offset long, size long, record_id string, record_type string")


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records, each by its offset.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and
    payload (null for revisits).  The digest of a response is computed from
    the payload that was read.
    """
    ship_package(index.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(n) if (n := name.strip("<>").removeprefix(_NAME)) else None
        for batch in batches:
            rows, held, current, file = [], 0, None, None
            for archive, offset, size in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != current:
                    system, inner = _open(archive)
                    current, file = archive, system.open_input_file(inner)
                file.seek(offset)
                data = gzip.decompress(file.read(size))
                head, _, block = data.partition(_END.encode())
                fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
                http, _, payload = block[: int(fields["content-length"])].partition(_END.encode())
                if fields["warc-type"] == "revisit":
                    n = int(http.decode().lower().rpartition("content-length:")[2])
                    rows.append((number(fields["warc-record-id"]), n, fields["warc-payload-digest"][5:], "revisit", number(fields["warc-refers-to"]), None))
                else:
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((number(fields["warc-record-id"]), len(payload), digest, "response", None, payload))
                    held += len(payload)
                if held > 16 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    return index.select("archive", "offset", "size").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages to WARC files under ``folder`` and return their offset index, stored beside them.

    ``folder`` is a new folder in the shared checkpoint folder by default.  A
    null html is an empty payload; repeated rows give a record each, and those
    that repeat the smallest page_id of equal payloads are all responses.
    """
    spark = pages.sparkSession
    folder = folder or work_folder(spark, "warc")
    write_streams(warc_records(pages), f"{folder}/streams")
    split_members(spark, f"{folder}/streams", f"{folder}/archives").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")

"""Archive web pages as WARC files on shared storage, storing equal payloads once, and read such archives."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.tables import read_table
from .shingles import parts
from .storage import stored
from .warc import digest_hex, page_record, read_records

LEAST_SHARED_BYTES = 1000
ID = "urn:page:"
RECORDS = ("page_id long, uri string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "verified boolean, payload binary")


def _payload() -> Column:
    return F.coalesce("html", F.lit("")).cast("binary")


def payload_references(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """(page_id, digest, refers_to) for pages whose payload, of ``least_bytes`` or more, also stands in a later page.

    Of equal payloads, the page with the largest id holds it. Only lengths and digests are shuffled.
    """
    brief = stored(pages.select("page_id", F.octet_length(_payload()).alias("size"), F.sha1(_payload()).alias("digest"))
                   .filter(F.col("size") >= least_bytes), "page-digests")
    holders = (brief.groupBy("size", "digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1").drop("n"))
    return (brief.join(holders, ["size", "digest"]).filter("page_id <> refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Write one record per page to archives in ``folder``, and return (path, records) of each archive.

    Takes ``page_id``, ``url`` and ``html``; a null page is an empty payload. A row that repeats an id gets a record of its own. Each task streams into a
    file of its own, named by its attempt; files of failed or repeated attempts are not in the returned list, so a
    lost executor neither loses nor repeats pages. No pages give no archives.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, count, out = f"{root}/{TaskContext.get().taskAttemptId():012d}.warc.gz", 0, None
        for batch in parts(batches):
            for page, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                out = out or store.open_output_stream(path, compression=None)
                out.write(page_record(f"{ID}{page}", date, (html or "").encode(), url,
                                      None if refers_to is None else f"{ID}{refers_to}"))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    whole = (pages.select("page_id", "url", "html", F.sha1(_payload()).alias("digest"))
             .join(payload_references(pages, least_bytes), ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to"))
    return stored(whole.mapInArrow(write, "path string, records long"), "page-archives")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives listed by ``path``: see ``RECORDS`` for the columns.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload, for revisits too. ``verified``
    says whether the stored digests agree. Each archive is read once, from start to end.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("uri", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("verified", pa.bool_()), ("payload", pa.binary())])
        number = lambda field: int(field.strip("<>").removeprefix(ID)) if field else None
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(path, compression=None) as stream:
                    for r in read_records(stream):
                        f = r.fields
                        revisit = f["warc-type"] == "revisit"
                        rows.append((number(f["warc-record-id"]), f.get("warc-target-uri"), int(r.http["content-length"]),
                                     digest_hex(f["warc-payload-digest"]), f["warc-type"],
                                     number(f.get("warc-refers-to")), r.verified,
                                     None if revisit or not with_payload else r.payload))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    paths = archives.select("path")
    return paths.repartition(max(paths.count(), 1)).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive all pages in a new folder of the shared checkpoint folder, and list every record read back."""
    folder = folder or shared_dir(spark, "warc")
    archives = write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(archives, folder, with_payload=False).drop("payload", "uri")

"""Web archives with a dictionary of their own.

Pages are written as WARC records to files in which each record is a Zstandard
frame by itself, so that a reader can start at any record. Pages are short and
alike, so a dictionary is built from records drawn at random from the whole table.
Each file begins with it, in a skippable frame that readers without support for it
pass over.
Of pages with equal payloads, one is kept as a response and the others revisit it.

Scale: every task writes files of its own in bounded memory. The manifest lists
the files of the attempts that succeeded, and readers go by it, so what a lost
executor left behind is never read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.tables import corpus_table, staged
from filmlake.sources.fs import shared_dir

#: First bytes of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
DICTIONARY_BYTES = 64 * 1024
#: Records that the dictionary is built from, about, and the greatest part of one.
SAMPLES, SAMPLE_BYTES = 1000, 16 * 1024
#: Bytes of the records of one file.
FILE_BYTES = 512 << 20
#: Bytes of records that a reader returns at a time.
READ_BYTES = 8 << 20
#: Smaller payloads are written again rather than referred to.
LEAST_REVISIT_BYTES = 100
URN = "urn:page:"


def record(id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A WARC record of a page; of its payload only the digest and the length if
    it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{URN}{'' if id is None else id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and "".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": refers_to and f"<{URN}{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary; records too few or too short to train on serve as
    they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        raw = b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b"\0")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: Iterator[bytes], file: io.RawIOBase, file_bytes: int, content: bytes) -> int:
    """Write a dictionary and then records until the file has so many bytes before
    compression or there are no more, and return their number."""
    file.write(DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content))
    size = count = 0
    while size < file_bytes and (one := next(records, None)) is not None:
        file.write(compressor.compress(one))
        size, count = size + len(one), count + 1
    return count


def read_archive(file: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of every record of an archive."""
    if file.read(4) != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    content = file.read(int.from_bytes(file.read(4), "little"))
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
    stream = io.BufferedReader(decompressor.stream_reader(file, read_across_frames=True))
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def opened(path: str) -> tuple[FileSystem, str]:
    """The file system of a path and the place in it. Spark's scheme ``s3a`` is ``s3`` here."""
    if path.startswith("file:/") and path[6] != "/":
        path = path.replace("file:/", "file:///", 1)
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1) if path.startswith("s3a://") else path)


def write_pages(pages: DataFrame, id: str, url: str, html: str, folder: str, *, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record of every row to archives in ``folder`` and return their
    manifest: ``path`` and ``records``.

    The payload is ``html`` in UTF-8, empty if null. Of the rows with equal
    payloads of some length, the one with the smallest id is the response; rows
    that repeat its id are responses too. A null id or address leaves its header
    empty. Other columns are ignored."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    pages = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    long = pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
    groups = long.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    records = pages.join(staged(groups.select("digest", "first"), "equal-payloads"), "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", F.expr("CASE WHEN id <> first THEN CAST(first AS STRING) END").alias("refers_to")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    sample = pages.sample(SAMPLES / max(SAMPLES, pages.count()), seed=0)
    sample = sample.select(F.col("id").cast("string"), "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload")).collect()
    content = dictionary([record(r.id, r.url, bytes(r.payload), None, date) for r in sample]).as_bytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            record(r.id, r.url, r.payload, r.refers_to, date)
            for batch in batches
            for r in batch.astype(object).where(batch.notna(), None).itertuples(index=False)
        )
        for first in rows:
            path = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"
            fs, place = opened(path)
            fs.create_dir(place.rpartition("/")[0], recursive=True)
            with fs.open_output_stream(place) as file:
                count = write_archive(chain([first], rows), file, file_bytes, content)
            yield pd.DataFrame({"path": [path], "records": [count]})

    return staged(records.mapInPandas(write, "path string, records long"), "archive-manifest")


def read_pages(manifest: DataFrame) -> DataFrame:
    """One row per record of the archives of a manifest: ``id`` and ``refers_to``
    as text, ``record_type``, ``url``, ``payload`` (null for revisits), and
    ``payload_bytes`` and ``payload_digest`` of the full payload."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            fs, place = opened(path)
            rows, size = [], 0
            with fs.open_input_stream(place) as file:
                for headers, block in read_archive(file):
                    rows.append(fields(headers, block))
                    size += len(block)
                    if size >= READ_BYTES:
                        yield pd.DataFrame(rows, dtype=object)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, dtype=object)

    paths = manifest.select("path").repartition(manifest.sparkSession.sparkContext.defaultParallelism)
    return paths.mapInPandas(
        read,
        "id string, refers_to string, record_type string, url string, payload binary, payload_bytes long, payload_digest string",
    )


def fields(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    response = headers["WARC-Type"] == "response"
    return {
        "id": headers["WARC-Record-ID"][len(URN) + 1 : -1] or None,
        "refers_to": headers.get("WARC-Refers-To", "")[len(URN) + 1 : -1] or None,
        "record_type": headers["WARC-Type"],
        "url": headers.get("WARC-Target-URI"),
        "payload": payload if response else None,
        "payload_bytes": len(payload) if response else int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": sha256(payload).hexdigest() if response else headers["WARC-Payload-Digest"].removeprefix("sha256:"),
    }


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder, read the archives back and list
    their records."""
    to = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    records = read_pages(write_pages(corpus_table(spark, folder, "pages"), "page_id", "url", "html", to))
    return records.select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )

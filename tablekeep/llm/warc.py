"""Writing pages to WARC archives, and reading them back.

Pages are ordered by key and cut into shards of about equal size, however the
keys are spread.  Each shard has a task of its own, which writes its files, starting a new file when the compressed size is
reached, under a temporary name; a finished file gets its final name and a row
in the manifest.  Readers follow the manifest alone, so what a lost task left
behind is never read.  The bytes depend only on the pages: a repeated task
writes the same files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.skew import lookup
from tablekeep.session import materialize, run_folder

REVISIT_BYTES = 1000
SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20
#: Keys looked at per shard to find where shards begin; 16 bytes each reach the driver.
KEYS_PER_SHARD = 100
#: Bytes of a record besides its payload, about.
HEADER_BYTES = 500
NAMES = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the public namespace of URLs


def _record_id(key: int, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMES, f'{key}/{digest}')}>"


def format_record(key: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page ``refers_to`` without its payload."""
    digest = hashlib.sha1(payload).hexdigest()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(key, digest)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
        f"Page-Key: {key}",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(refers_to, digest)}",
            f"Refers-To-Key: {refers_to}",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """``(WARC fields, HTTP header, payload)`` of each record of an open archive."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while lines.readline():
            fields = {}
            while line := lines.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = lines.read(int(fields["Content-Length"]))
            if hashlib.sha1(block).hexdigest() != fields["WARC-Block-Digest"].removeprefix("sha1:"):
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
            header, _, payload = block.partition(b"\r\n\r\n")
            lines.read(4)
            yield fields, header, payload


def _revisits(pages: DataFrame) -> DataFrame:
    """``key, digest, refers_to`` of the pages whose payload a page with a larger key has too."""
    long = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("key", F.sha1("payload").alias("digest"))
    long = materialize(long, "warc", "digests")
    last = long.groupBy("digest").agg(F.count("*").alias("n"), F.max("key").alias("refers_to")).where("n > 1")
    found = lookup(long, materialize(last, "warc", "repeated"), "digest", "n", "key")
    return found.where("key < refers_to").distinct()


def shard_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first key of every shard but the first, so that shards have about ``shard_bytes``.

    They come from the sizes of about ``KEYS_PER_SHARD`` pages per shard, which
    the keys' hashes pick: the same pages always give the same shards."""
    sizes = materialize(pages.select("key", (F.octet_length("payload") + HEADER_BYTES).alias("bytes")), "warc", "sizes")
    rows, total = sizes.agg(F.count("*"), F.sum("bytes")).first()
    shards = -(-(total or 0) // shard_bytes)
    if shards < 2:
        return np.empty(0, np.int64)
    picked = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(min(1.0, shards * KEYS_PER_SHARD / rows) * (1 << 30))
    found = sizes.where(picked).orderBy("key").toPandas()
    before = found["bytes"].cumsum() - found["bytes"]
    shard = (before * shards // max(1, found["bytes"].sum())).to_numpy()
    return np.unique(found["key"].to_numpy()[1:][np.diff(shard) > 0])


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` below ``folder``; returns the manifest ``file, records, bytes``.

    Payloads are ``html`` in UTF-8, null being empty.  Of pages with equal
    payloads of 1,000 bytes or more, the one with the largest key is written
    whole and the others refer to it.  Rows that repeat a page are each written
    like it, in one shard.  Rows without a key are not archived.  An empty table gives an
    empty manifest.  ``folder`` must be shared by all executors."""
    pages = pages.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    starts = shard_starts(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, keys.to_numpy(), "right").astype("int32"))

    # What a page refers to comes just before the page in its shard's order, so
    # the payloads move only once.
    revisits = _revisits(pages).select("key", F.lit(0).alias("turn"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "refers_to", "digest")
    rows = pages.select("key", F.lit(1).alias("turn"), "url", "payload", F.lit(None).cast("long").alias("refers_to"), F.lit(None).cast("string").alias("digest"))
    rows = rows.union(revisits).withColumn("shard", shard_of("key"))
    rows = rows.repartitionById(len(starts) + 1, "shard").sortWithinPartitions("key", "turn", "url", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        shard = number = records = size = 0
        out = temporary = None
        known: dict = {}

        def close() -> pa.RecordBatch:
            out.close()
            name = f"pages-{shard:06d}-{number:05d}.warc.gz"
            system.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "records": records, "bytes": size}])

        for batch in batches:
            for row in batch.to_pylist():
                if row["turn"] == 0:
                    known = {"key": row["key"], row["digest"]: row["refers_to"]} | (known if known.get("key") == row["key"] else {})
                    continue
                if out and (row["shard"] != shard or size >= file_bytes):
                    yield close()
                    number, out = (number + 1 if row["shard"] == shard else 0), None
                if not out:
                    shard, records, size = row["shard"], 0, 0
                    temporary = f"{root}/temporary-{uuid.uuid4().hex}"
                    out = system.open_output_stream(temporary, compression=None)
                refers_to = known.get(hashlib.sha1(row["payload"]).hexdigest()) if known.get("key") == row["key"] else None
                packed = gzip.compress(format_record(row["key"], row["url"], row["payload"], refers_to, date), 6, mtime=0)
                out.write(packed)
                records, size = records + 1, size + len(packed)
        if out:
            yield close()

    return materialize(rows.mapInArrow(run, "file string, records long, bytes long"), "warc", "manifest")


def read_archives(manifest: DataFrame, key: str = "page_id") -> DataFrame:
    """Every record of the manifest's files: ``key, url, payload_bytes, payload_digest, record_type, refers_to, payload``.

    The payload of a revisit is null; its size and digest are those of the full payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                system, path = fs.FileSystem.from_uri(file)
                with system.open_input_stream(path, compression=None) as stream:
                    for fields, header, payload in read_records(stream):
                        whole = fields["WARC-Type"] == "response"
                        row = {
                            "key": int(fields["Page-Key"]),
                            "url": fields["WARC-Target-URI"],
                            "payload_bytes": len(payload) if whole else int(header.rpartition(b": ")[2]),
                            "payload_digest": hashlib.sha1(payload).hexdigest() if whole else fields["WARC-Payload-Digest"][5:],
                            "record_type": fields["WARC-Type"],
                            "refers_to": None if whole else int(fields["Refers-To-Key"]),
                            "payload": payload if whole else None,
                        }
                        yield pa.RecordBatch.from_pylist([row], schema=schema)

    schema = pa.schema(
        [("key", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )
    files = manifest.select("file").repartitionByRange(max(1, manifest.count()), "file")
    found = files.mapInArrow(
        run, "key long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
    return found.withColumnRenamed("key", key)


def round_trip(pages: DataFrame, **options) -> DataFrame:
    """Archive ``pages`` in a fresh folder under the session's shared one, and read the records back."""
    folder = f"{run_folder(pages.sparkSession, 'warc')}/archives"
    if "://" not in folder:
        folder = f"file://{folder}" if not folder.startswith("file:") else "file://" + folder.removeprefix("file:")
    return read_archives(write_archives(pages, folder, **options))

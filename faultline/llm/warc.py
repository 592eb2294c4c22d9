"""Writes web pages as sharded WARC archives and reads them back.

Records are range-sorted, and ranges depend on the pages alone, so the same
input gives the same archives. Files roll when their compressed size passes a limit. Tasks write under temporary
names; only files that a finished task reports are renamed and listed in the
manifest, so lost or repeated tasks leave no half archives behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import shuffle_partitions

ROLL_BYTES = 1 << 30
#: Payloads from this size on are stored once; their copies become revisit records.
LEAST_SHARED_BYTES = 1000
RECORDS = ("page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint")
_FILES = "name string, temporary string, records bigint, bytes bigint"
_BATCH_BYTES = 16 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def warc_record(page_id: int | None, url: str | None, html: str | None, digest: str, size: int, refers_to: int | None,
                date: str) -> bytes:
    """One record with its headers. A revisit has no payload and names the record that holds it."""
    label = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if refers_to is not None else (html or "").encode())
    heads = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": label,
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "X-Page-ID": page_id,
        "X-Payload-Length": size,
    }
    if refers_to is not None:
        heads |= {"WARC-Refers-To": record_id(refers_to, digest), "X-Refers-To-Page-ID": refers_to,
                  "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    heads |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in heads.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def with_notes(pages: DataFrame, least_shared: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Pages (page_id, url, html) with digest and size, and for each copy a small row that names its original.

    Of equal payloads the largest page id keeps it. A note has the key of the
    page it is about, and ``refers_to``. So pages and notes meet when rows are
    dealt out by their keys, and no html moves for a join.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html", F.sha1(html).alias("digest"),
                         F.octet_length(html).cast("bigint").alias("size"), F.lit(None).cast("bigint").alias("refers_to"))
    slim = pages.select("page_id", "url", "digest").where((F.col("size") >= least_shared) & F.col("page_id").isNotNull())
    kept = slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    notes = slim.join(kept.drop("n"), "digest").where("page_id <> refers_to").distinct()
    return pages.unionByName(notes, allowMissingColumns=True)


#: Keys looked at for each shard when the pages are cut into ranges.
_KEYS_PER_SHARD = 100


def shard_of(pages: DataFrame, shards: int) -> Column:
    """The number of the range of (url, page_id) that a row belongs to, of at most ``shards`` about equal ones.

    Ranges are cut at keys chosen by hash, so the same pages always give the same ranges.
    """
    share = _KEYS_PER_SHARD * shards / max(1, pages.count())
    draw = F.pmod(F.xxhash64("url", "page_id"), F.lit(1 << 30)) / (1 << 30)
    keys = pages.where(draw < share).select("url", F.col("page_id").cast("bigint")).distinct().orderBy("url", "page_id").collect()
    cuts = [keys[k * len(keys) // shards] for k in range(1, shards)] if len(keys) > shards else keys[1:]
    if not cuts:
        return F.lit(0)
    starts = F.array(*[F.struct(F.lit(url).cast("string").alias("url"), F.lit(page_id).cast("bigint").alias("page_id")) for url, page_id in cuts])
    return F.size(F.filter(starts, lambda start: start <= F.struct("url", "page_id")))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", roll_bytes: int = ROLL_BYTES,
                   least_shared: int = LEAST_SHARED_BYTES) -> list[dict]:
    """Write every row of ``pages`` (page_id, url, html) as a record and return the manifest.

    ``folder`` must be new and in a store that all executors reach. Null html
    is an empty payload; a null url leaves out that header; rows without an
    id are stored as responses. Repeated rows give repeated records. An empty
    table gives an empty manifest. The manifest has one entry per file.
    """
    staging = f"{folder}/_temporary-{uuid.uuid4().hex}"
    store, at = file_system(staging)
    store.create_dir(at)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = file_system(staging)
        files, out, shard, note = [], None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                key = row["url"], row["page_id"], row["digest"]
                if row["size"] is None:
                    note = key, row["refers_to"]
                    continue
                if out is not None and (row["shard"] != shard or files[-1]["bytes"] >= roll_bytes):
                    out.close()
                    out = None
                if out is None:
                    number = number + 1 if row["shard"] == shard else 0
                    shard = row["shard"]
                    name = f"part-{shard:06d}-{number:05d}.warc.gz"
                    files.append({"name": name, "temporary": f"{name}.{uuid.uuid4().hex}", "records": 0, "bytes": 0})
                    out = store.open_output_stream(f"{at}/{files[-1]['temporary']}", compression=None)
                refers_to = note[1] if note and note[0] == key else None
                packed = gzip.compress(warc_record(row["page_id"], row["url"], row["html"], row["digest"], row["size"],
                                                   refers_to, date), 6, mtime=0)
                out.write(packed)
                files[-1]["records"] += 1
                files[-1]["bytes"] += len(packed)
        if out is not None:
            out.close()
        if files:
            yield pa.RecordBatch.from_pylist(files)

    shards = shuffle_partitions(pages.sparkSession)
    rows = with_notes(pages, least_shared).withColumn("shard", shard_of(pages, shards)).repartitionById(shards, F.col("shard"))
    # A note has no size and comes just before its page.
    ranged = rows.sortWithinPartitions("shard", "url", "page_id", "digest", F.asc_nulls_first("size"))
    done = sorted((r.asDict() for r in ranged.mapInArrow(write, _FILES).collect()), key=lambda f: f["name"])
    store, base = file_system(folder)
    for f in done:
        store.move(f"{at}/{f.pop('temporary')}", f"{base}/{f['name']}")
    with store.open_output_stream(f"{at}/manifest.json") as out:
        out.write(json.dumps(done, indent=1).encode())
    store.move(f"{at}/manifest.json", f"{base}/manifest.json")  # its presence marks the archives as complete
    store.delete_dir(at)
    return done


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an open archive."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            heads = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode().partition(":")
                heads[name.lower()] = value.strip()
            yield heads, archive.read(int(heads["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row (see ``RECORDS``) per record of the archives that the manifest of ``folder`` lists.

    Digest and size of a response are worked out anew from its payload; a
    revisit has the values of the payload it refers to.
    """
    store, base = file_system(folder)
    with store.open_input_stream(f"{base}/manifest.json") as f:
        names = [x["name"] for x in json.loads(f.read())]

    def number(value: str | None) -> int | None:
        return None if value is None else int(value)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64())])
        rows, size = [], 0
        for batch in batches:
            for name in batch["name"].to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for heads, block in records_of(stream):
                        payload = block.partition(b"\r\n\r\n")[2] if heads["warc-type"] == "response" else None
                        rows.append({
                            "page_id": number(heads.get("x-page-id")), "url": heads.get("warc-target-uri"), "payload": payload,
                            "payload_bytes": int(heads["x-payload-length"]) if payload is None else len(payload),
                            "payload_digest": base64.b32decode(heads["warc-payload-digest"].removeprefix("sha1:")).hex()
                            if payload is None else hashlib.sha1(payload).hexdigest(),
                            "record_type": heads["warc-type"], "refers_to": number(heads.get("x-refers-to-page-id"))})
                        size += len(block)
                        if size > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.createDataFrame([(n,) for n in names], "name string")
    return files.repartition(max(1, min(len(names), shuffle_partitions(spark)))).mapInArrow(read, RECORDS)

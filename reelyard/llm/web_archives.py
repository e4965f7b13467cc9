"""WARC archives: monolithic gzip files rewritten record by record, with an offset index.

Some writers compress a whole archive as one gzip stream, so that reading the
last record means inflating everything before it. The normaliser inflates such
a file once, as a stream, and writes every record as a gzip member of its own.
A sidecar index lists where each member starts and how long it is; any record
can then be read alone. On the way, a record whose payload an earlier record
already holds becomes a revisit record, which refers to that one.

Tasks write files of bounded size to a shared folder, each attempt under a name
of its own; only files that a finished task reported are read later, so a lost
executor leaves nothing half-written in the result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.session import cut_lineage, new_folder

#: Payload bytes after which a task starts another archive.
ARCHIVE_BYTES = 256_000_000
CHUNK = 1 << 20
LEVEL = 3
GZIP = 31
WARC_DATE = "2026-07-01T00:00:00Z"


#: Spark's names of stores that Arrow calls otherwise; DBFS is also mounted as a folder.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "abfs://": "abfss://", "dbfs:/": "file:///dbfs/"}


def store_uri(path: str) -> str:
    """The URI by which Arrow opens a path that Spark writes to."""
    for ours, theirs in SCHEMES.items():
        if path.startswith(ours):
            return theirs + path.removeprefix(ours).lstrip("/")
    if "://" in path:
        return path
    return "file:///" + path.removeprefix("file:").lstrip("/")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store_uri(path))


def base32_sha1(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def _line(value) -> str:
    """A header value on one line, as a URI would spell it."""
    return quote(str(value), safe=":/?#[]@!$&'()*+,;=%~") if value is not None else ""


def response_record(page: str | None, url: str | None, payload: bytes, digest: str) -> bytes:
    """A response record: WARC headers, the HTTP response's headers and its payload."""
    block = _http_headers(len(payload)) + payload
    return _record("response", page, url, digest, block)


def _http_headers(length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()


def _record(kind: str, page: str | None, url: str | None, digest: str, block: bytes, extra: str = "") -> bytes:
    identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{page}|{url}|{digest}|{kind}")
    key = "" if page is None else f"Source-Page: {_line(page)}\r\n"
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{identity}>\r\nWARC-Date: {WARC_DATE}\r\n"
            f"WARC-Target-URI: {_line(url)}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{key}{extra}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def parse_headers(data: bytes) -> dict[str, str]:
    """Header names in lower case and their values, from the lines after the first."""
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in a gzip stream of one or many members, a chunk at a time."""
    buffer, inflater = bytearray(), zlib.decompressobj(GZIP)
    headers, needed = None, 0

    def records():
        nonlocal headers, needed
        while True:
            if headers is None:
                end = buffer.find(b"\r\n\r\n")
                if end < 0:
                    return
                headers = parse_headers(bytes(buffer[:end]))
                needed = int(headers["content-length"])
                del buffer[:end + 4]
            if len(buffer) < needed + 4:
                return
            block = bytes(buffer[:needed])
            del buffer[:needed + 4]
            found, headers = headers, None
            yield found, block

    for chunk in chunks:
        while chunk:
            buffer += inflater.decompress(chunk, 4 * CHUNK)
            yield from records()
            if inflater.eof:
                chunk, inflater = inflater.unused_data, zlib.decompressobj(GZIP)
            else:
                chunk = inflater.unconsumed_tail
    buffer += inflater.flush()
    yield from records()
    if headers is not None or buffer:
        raise ValueError("the archive ends inside a record")


def _chunks(path: str) -> Iterator[bytes]:
    store, name = _store(path)
    with store.open_input_stream(name, compression=None) as file:
        while chunk := file.read(CHUNK):
            yield chunk


def write_monolithic(pages: DataFrame, folder: str, key: str, url: str, payload: str) -> DataFrame:
    """Write all rows as archives that are one gzip stream each; one row per record comes back.

    Columns: ``archive``, ``number`` (of the record in it), ``key``, ``url``,
    ``digest`` (hex SHA-1 of the payload) and ``size`` in bytes.
    """
    fields = "archive string, number long, key string, url string, digest string, size long"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file = deflater = path = None
        written = number = 0
        rows = []
        for batch in batches:
            for page, address, data in zip(batch["key"], batch["url"], batch["payload"]):
                if file is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    store, name = _store(path)
                    store.create_dir(name.rpartition("/")[0])
                    file, deflater, written, number = store.open_output_stream(name, compression=None), zlib.compressobj(LEVEL, 8, GZIP), 0, 0
                digest = hashlib.sha1(data).hexdigest()
                file.write(deflater.compress(response_record(page, address, data, base32_sha1(digest))))
                rows.append((path, number, page, address, digest, len(data)))
                written, number = written + len(data), number + 1
                if written >= ARCHIVE_BYTES:
                    file.write(deflater.flush())
                    file.close()
                    file = None
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")])
            rows = []
        if file is not None:
            file.write(deflater.flush())
            file.close()

    body = F.when(F.col(payload).isNull(), F.lit("")).otherwise(F.col(payload)).cast("binary")
    return cut_lineage(pages.select(F.col(key).cast("string").alias("key"), F.col(url).cast("string").alias("url"),
                                    body.alias("payload")).mapInPandas(write, fields))


def find_revisits(records: DataFrame, number_type: str = "long", min_bytes: int = 0) -> DataFrame:
    """Records whose payload another record holds: columns ``archive``, ``number``, ``first_key``, ``first_url``.

    Of the records with equal payloads of at least ``min_bytes``, the one with
    the smallest key (null last; then the first written) keeps its payload.
    """
    rank = F.struct(F.col("key").isNull().alias("none"), F.col("key").cast(number_type).alias("order"),
                    "archive", "number", "key", "url")
    large = records.filter(F.col("size") >= min_bytes)
    firsts = (large.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("copies"))
              .filter("copies > 1").select("digest", "first"))
    return (large.join(firsts, "digest")
            .filter((F.col("archive") != F.col("first.archive")) | (F.col("number") != F.col("first.number")))
            .select("archive", "number", F.col("first.key").alias("first_key"), F.col("first.url").alias("first_url")))


def normalise(archives: DataFrame, revisits: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record and write its sidecar index.

    ``archives`` has one row per file in ``archive``. Returns ``index``, the
    paths of the sidecar files: text files with one JSON line per record, which
    give archive, offset and length of its member.
    """
    listed = revisits.groupBy("archive").agg(F.collect_list(F.struct("number", "first_key", "first_url")).alias("again"))
    work = archives.select("archive").distinct().join(listed, "archive", "left")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, again in zip(batch["archive"], batch["again"]):
                firsts = {r["number"]: r for r in again} if again is not None else {}
                yield pd.DataFrame({"index": [_rewrite_file(path, firsts, folder)]})

    # About one file per task, as long as there are cores: files are of bounded size, and each is inflated as a stream.
    tasks = max(work.sparkSession.sparkContext.defaultParallelism, work.count() // 4)
    return cut_lineage(work.repartition(tasks, "archive").mapInPandas(rewrite, "index string"))


def _rewrite_file(path: str, firsts: dict, folder: str) -> str:
    target = f"{folder}/{uuid.uuid4().hex}"
    store, name = _store(target)
    store.create_dir(name.rpartition("/")[0])
    offset, lines = 0, []
    with store.open_output_stream(name + ".warc.gz", compression=None) as out:
        for number, (headers, block) in enumerate(read_records(_chunks(path))):
            digest = headers["warc-payload-digest"].removeprefix("sha1:")
            page, address = headers.get("source-page"), headers.get("warc-target-uri")
            first = firsts.get(number)
            if first is None:
                record = _record("response", page, address, digest, block)
            else:
                extra = ("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                         f"WARC-Refers-To-Target-URI: {_line(first['first_url'])}\r\n")
                if first["first_key"] is not None:
                    extra += f"Refers-To-Page: {_line(first['first_key'])}\r\n"
                record = _record("revisit", page, address, digest, block[:block.index(b"\r\n\r\n") + 4], extra)
            packer = zlib.compressobj(LEVEL, 8, GZIP)
            member = packer.compress(record) + packer.flush()
            out.write(member)
            lines.append(json.dumps({"archive": target + ".warc.gz", "offset": offset, "length": len(member)}))
            offset += len(member)
    with store.open_output_stream(name + ".index", compression=None) as out:
        out.write("".join(line + "\n" for line in lines).encode())
    return target + ".index"


def checked_payload(payload: bytes, digest: str, length: int) -> bytes:
    """The payload of a response as read; an error if its length or SHA-1 is not what the headers say."""
    if len(payload) != length or base32_sha1(hashlib.sha1(payload).hexdigest()) != digest:
        raise ValueError(f"archived payload of {len(payload)} bytes differs from its headers: {length} bytes, sha1:{digest}")
    return payload


def read_archives(spark: SparkSession, folder: str, indexes: DataFrame) -> DataFrame:
    """Read every record listed in the sidecar indexes, each by its own offset.

    Columns: ``page``, ``url``, ``record_type``, ``payload_digest``,
    ``payload_bytes`` (of the full payload, also for revisits), ``refers_to``
    and ``payload`` (null for revisits). A response whose payload does not match
    its headers is an error.
    """
    fields = ("page string, url string, record_type string, payload_digest string, payload_bytes long, "
              "refers_to string, payload binary")
    entries = spark.read.schema("archive string, offset long, length long").json(f"{folder}/*.index")
    finished = indexes.select(F.regexp_replace("index", r"\.index$", ".warc.gz").alias("archive"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = file = None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(batch["archive"], batch["offset"], batch["length"]):
                if archive != path:
                    if file is not None:
                        file.close()
                    store, name = _store(archive)
                    path, file = archive, store.open_input_file(name)
                file.seek(offset)
                ((headers, block),) = read_records(iter([file.read(length)]))
                head, _, payload = block.partition(b"\r\n\r\n")
                kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                size = int(parse_headers(head)["content-length"])
                rows.append((headers.get("source-page"), headers.get("warc-target-uri"), kind, digest, size,
                             headers.get("refers-to-page"),
                             checked_payload(payload, digest, size) if kind == "response" else None))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")])
        if file is not None:
            file.close()

    # Neighbours in an archive stay together; a large one is read by several tasks.
    tasks = max(spark.sparkContext.defaultParallelism, indexes.count())
    return (entries.join(finished, "archive", "left_semi").repartitionByRange(tasks, "archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInPandas(read, fields))


def archive_pages(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html",
                  min_bytes: int = 0) -> DataFrame:
    """Archive every page, normalise the archives and read all records back by offset.

    Null payloads count as empty. A repeated row is a record of its own and
    revisits the first. See ``read_archives`` for the columns.
    """
    spark = pages.sparkSession
    records = write_monolithic(pages, new_folder(spark, "archives-monolithic"), key, url, payload)
    target = new_folder(spark, "archives")
    indexes = normalise(records, find_revisits(records, dict(pages.dtypes)[key], min_bytes), target)
    if not indexes.limit(1).count():
        return spark.createDataFrame([], "page string, url string, record_type string, payload_digest string, "
                                         "payload_bytes long, refers_to string, payload binary")
    return read_archives(spark, target, indexes)

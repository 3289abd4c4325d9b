"""Web pages in WARC archives, with a two-level index of captures.

Archives are written and read by Spark, so they can lie in any store it reaches.
The index is sorted by URL with the host reversed, which puts a site's pages side by
side. Its lines lie in compressed blocks; a small directory has the first line of
each block. To find a page, the directory is searched, one block unpacked and
searched, and the record alone read from its archive.
"""

from __future__ import annotations

import hashlib
import json
import time
import zlib
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

#: Pages with equal content of at least this many bytes are stored once.
REVISIT_BYTES = 1000
#: Records of one archive file, at most. Larger pages get a file each, so that no file outgrows a reader.
ARCHIVE_RECORDS = 2_000
LARGE_PAGE_BYTES = 1 << 18
#: Captures of one index block.
BLOCK_LINES = 3_000

_END = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_SCHEMA = (
    "url_key string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, file string, offset long, length long"
)


def _record(page_id: Column, url: Column, payload: Column, digest: Column, original: Column) -> Column:
    """A WARC record without the two line ends after it; a revisit has the HTTP headers, but no payload."""
    revisit = original.isNotNull()
    name = lambda of: F.concat(F.lit("<urn:x-page:"), F.coalesce(of.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit(_END + _END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    clean_url = F.regexp_replace(F.coalesce(url, F.lit("about:blank")), r"[\x00-\x20]+", "%20")
    headers = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(page_id)),
        ("WARC-Date", F.lit(time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()))),
        ("WARC-Target-URI", clean_url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        ("WARC-Profile", F.when(revisit, _REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, name(original))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{key}: "), value) for key, value in headers]  # null, and left out, where it has no value
    return F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines), F.lit(_END + _END), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to new WARC files at ``path``.

    Of pages with equal content of REVISIT_BYTES or more, the one with the largest id
    holds it and the others refer to it; rows that repeat that id hold it too. Null
    html is empty content.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha1(payload.cast("binary"))
    large = F.octet_length(payload) >= REVISIT_BYTES
    shared = (
        pages.filter(large)
        .groupBy(digest.alias("of_digest"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1 and original is not null")
        .drop("n")
    )
    # Stored, its size is known: where Spark finds it small enough to send to all tasks, no page is shuffled.
    shared = write_table(shared, run_folder(pages.sparkSession, "shared_pages"))
    stored = pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest")).join(
        shared, (F.col("digest") == F.col("of_digest")), "left"
    )
    original = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    record = _record(F.col("page_id"), F.col("url"), F.col("payload"), F.col("digest"), original)
    is_large = (F.octet_length("payload") > LARGE_PAGE_BYTES) & original.isNull()
    for rows, per_file, mode in ((~is_large, ARCHIVE_RECORDS, "errorifexists"), (is_large, 1, "append")):
        # A record ends with two line ends, which the text writer puts after each row.
        files = stored.filter(rows).select(record).write.mode(mode).option("lineSep", _END + _END)
        files.option("maxRecordsPerFile", per_file).text(path)


def url_key(url: str) -> str:
    """``url`` with its host reversed and in front: http://www.a.org/b is org,a,www)/b."""
    scheme, mark, rest = url.partition("://")
    if not mark:
        return url
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = rest[:end].lower().rpartition("@")[2]
    host, _, port = host.partition(":")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (rest[end:] or "/")


def parse_records(data: bytes, file: str):
    """Captures of one archive, as tuples in the order of CAPTURE_SCHEMA. Digests are taken of what is read."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        headers = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split(_END)[1:])
        end = body + int(headers["Content-Length"])
        payload = data.index(b"\r\n\r\n", body, end) + 4
        http = dict(line.split(": ", 1) for line in data[body : payload - 4].decode().split(_END)[1:])
        number = lambda name: int(n) if (n := headers.get(name, "::").split(":")[2]) else None
        revisit = headers["WARC-Type"] == "revisit"
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and hashlib.sha1(data[payload:end]).hexdigest() != digest:
            raise ValueError(f"{file}: the record at {at} doesn't hold what its digest says")
        url = headers["WARC-Target-URI"]
        yield (
            url_key(url), number("WARC-Record-ID"), url, int(http["Content-Length"]), digest, headers["WARC-Type"],
            number("WARC-Refers-To") if revisit else None, file, at, end - at,
        )
        at = end + 4


def index_archives(spark: SparkSession, archives: str, path: str) -> None:
    """Read all archives in the folder ``archives`` and write their index at ``path``."""

    def captures(batches):
        names = [field.split()[0] for field in CAPTURE_SCHEMA.split(", ")]
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows = list(parse_records(content.as_py(), file.as_py()))
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

    def blocks(batches):
        shard, number, lines = TaskContext.get().partitionId(), 0, []

        def packed():
            data = zlib.compress("\n".join(json.dumps([*line.values()]) for line in lines).encode())
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "block": number, "first_key": lines[0]["url_key"], "last_key": lines[-1]["url_key"], "data": data}]
            ).cast(block_schema)

        for batch in batches:
            for line in batch.to_pylist():
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    yield packed()
                    number, lines = number + 1, []
        if lines:
            yield packed()

    text, long = pa.string(), pa.int64()
    kinds = {"string": text, "long": long}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in CAPTURE_SCHEMA.split(", "))])
    block_schema = pa.schema(
        [("shard", pa.int32()), ("block", pa.int32()), ("first_key", text), ("last_key", text), ("data", pa.binary())]
    )
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    key = ["url_key", "page_id", "offset"]
    ordered = files.mapInArrow(captures, CAPTURE_SCHEMA).repartitionByRange(*key).sortWithinPartitions(*key)
    packed = ordered.mapInArrow(blocks, "shard int, block int, first_key string, last_key string, data binary")
    packed.write.mode("errorifexists").option("parquet.block.size", str(1 << 20)).parquet(f"{path}/blocks")
    directory = spark.read.parquet(f"{path}/blocks").drop("data")
    directory.write.mode("errorifexists").parquet(f"{path}/directory")


def _lines(data: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(data).decode().split("\n")]


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the index at ``path``, with the columns of CAPTURE_SCHEMA."""
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [field.split() for field in CAPTURE_SCHEMA.split(", ")]

    def unpack(batches):
        for batch in batches:
            for data in batch["data"]:
                columns = zip(*_lines(data.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kinds[kind]) for values, (_, kind) in zip(columns, fields)], [n for n, _ in fields]
                )

    return spark.read.parquet(f"{path}/blocks").select("data").mapInArrow(unpack, CAPTURE_SCHEMA)


class CaptureIndex:
    """Single pages by URL. The directory, one entry for every BLOCK_LINES captures, is held in memory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        rows = spark.read.parquet(f"{path}/directory").orderBy("shard", "block").collect()
        self.blocks = [(r["shard"], r["block"]) for r in rows]
        self.first = [r["first_key"] for r in rows]
        self.last = [r["last_key"] for r in rows]

    def find(self, url: str) -> list[dict]:
        """Captures of ``url``."""
        key, names = url_key(url), [field.split()[0] for field in CAPTURE_SCHEMA.split(", ")]
        found = []
        for shard, block in self.blocks[bisect_left(self.last, key) : bisect_right(self.first, key)]:
            blocks = self.spark.read.parquet(f"{self.path}/blocks")
            lines = _lines(bytes(blocks.filter((F.col("shard") == shard) & (F.col("block") == block)).first()["data"]))
            keys = [line[0] for line in lines]
            found += [dict(zip(names, line)) for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]]
        return found

    def record(self, capture: dict) -> bytes:
        """The record of a capture, read alone from its archive."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).open(path)
        try:
            stream.seek(capture["offset"])
            return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
        finally:
            stream.close()


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, index the archives and list what they hold."""
    folder = run_folder(spark, "web_archive")
    write_archives(read_table(spark, sf_dir, "pages"), f"{folder}/archives")
    index_archives(spark, f"{folder}/archives", f"{folder}/index")
    return read_captures(spark, f"{folder}/index").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key"
    )

"""Web archives (WARC 1.1) in which every record is a gzip member of its own, with an index.

Spark's text writer puts whole archives into a single gzip stream, from which no record can
be read without inflating all before it. The normaliser inflates such a stream once and
rewrites each record as its own member; a sidecar index then leads to any record.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesmetrics.llm.tables import stored

CHUNK = 1 << 16
GZIP = 31  # window bits of zlib for a gzip header and trailer
END = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER = pa.schema({"archive": pa.string(), "number": pa.int64(), "member": pa.binary()})
PLACE = pa.schema({"archive": pa.string(), "record_id": pa.string(), "offset": pa.int64(), "length": pa.int64()})
RECORD = pa.schema({"archive": pa.string(), "offset": pa.int64(), "fields": pa.map_(pa.string(), pa.string()), "block": pa.binary()})
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def page_records(pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """A WARC record for every page as text, in the column ``record``, without its last line end.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are ignored. The
    payload is the html in UTF-8; a null counts as empty. Of pages with equal payloads of at
    least ``min_revisit_bytes`` bytes, the one with the largest page_id holds the payload and
    the others are revisits that refer to it. A page without a URL has no target field.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"), sha1_base32(html).alias("digest"))
    holders = stored(pages.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("holder")))
    pages = pages.join(holders, "digest", "left").withColumn("again", F.coalesce(F.col("holder") != F.col("page_id"), F.lit(False)))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), "bytes", F.lit(END * 2))
    block = F.concat(F.col("http"), F.when(F.col("again"), "").otherwise(F.col("html")))
    field = lambda name, value: F.concat(F.lit(f"{END}{name}: "), value)
    page_urn = lambda column: F.concat(F.lit("<urn:page:"), column, F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        field("WARC-Record-ID", page_urn("page_id")),
        field("WARC-Date", F.lit(date)),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("again"), F.concat(field("WARC-Refers-To", page_urn("holder")), field("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("block")),
    )
    return pages.withColumn("http", http).withColumn("block", block).select(F.concat(head, F.lit(END * 2), "block").alias("record"))


def sha1_base32(text: Column) -> Column:
    """The SHA-1 digest in upper-case base32: eight digits for every five bytes."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(text.cast("binary")), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_streams(records: DataFrame, folder: str) -> None:
    """Writes archives of which each is one gzip stream."""
    records.write.option("compression", "gzip").option("lineSep", END * 2).text(folder)


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrites the archives in ``source`` with a gzip member for each record.

    They go to ``target``/archives, a folder for each source file, and the index to
    ``target``/index. An archive may hold any number of gzip members, but at most 2 GB.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, content in _archives(batches):
            yield from _batches(((archive, k, _without_last_zero(deflated(x))) for k, x in enumerate(split(inflated(content)))), MEMBER)

    # The line end after each row is the zero byte that ends nearly every member.
    name = F.regexp_extract("archive", r"([^/.]+)[^/]*$", 1)
    packed = _files(spark, source).withColumn("archive", name).mapInArrow(members, from_arrow_schema(MEMBER)).sortWithinPartitions("archive", "number")
    packed.select("archive", F.col("member").cast("string")).write.partitionBy("archive").option("lineSep", "\0").text(f"{target}/archives")
    places = lambda batches: (x for archive, content in _archives(batches) for x in _batches(member_places(archive, content), PLACE))
    _files(spark, f"{target}/archives").mapInArrow(places, from_arrow_schema(PLACE)).write.parquet(f"{target}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of normalised archives, each read from front to back in one task.

    Returns ``archive``, ``offset``, ``fields`` (a map with the header's fields, named in lower
    case) and ``block`` (binary).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, content in _archives(batches):
            yield from _batches((_record(archive, content, start, length) for _, _, start, length in member_places(archive, content)), RECORD)

    return _files(spark, f"{folder}/archives").mapInArrow(read, from_arrow_schema(RECORD))


def find_records(spark: SparkSession, folder: str, record_ids: DataFrame) -> DataFrame:
    """The records of normalised archives whose ``record_id`` is in ``record_ids``, as ``read_records`` gives them.

    The index leads to each, so nothing else in the archives is inflated.
    """
    index = spark.read.parquet(f"{folder}/index").join(record_ids.select("record_id"), "record_id", "left_semi")
    places = index.groupBy("archive").agg(F.collect_list(F.struct("offset", "length")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (archive, content), places in zip(_archives([batch]), batch["places"].to_pylist()):
                yield from _batches((_record(archive, content, x["offset"], x["length"]) for x in places), RECORD)

    return _files(spark, f"{folder}/archives").join(places, "archive").mapInArrow(read, from_arrow_schema(RECORD))


def pages_of(records: DataFrame) -> DataFrame:
    """The pages behind records: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``payload`` (null for revisits)."""
    number = lambda name: F.regexp_extract(F.col("fields")[name], r"(-?\d+)>$", 1).cast("long")
    http = F.expr(r"substring_index(cast(block as string), '\r\n\r\n', 1)")
    kind = F.col("fields")["warc-type"]
    return records.withColumn("http", http).select(
        number("warc-record-id").alias("page_id"),
        F.regexp_extract("http", r"Content-Length: (\d+)", 1).cast("long").alias("payload_bytes"),
        F.regexp_replace(F.col("fields")["warc-payload-digest"], "^sha1:", "").alias("payload_digest"),
        kind.alias("record_type"),
        F.when(kind == "revisit", number("warc-refers-to")).alias("refers_to"),
        F.when(kind == "response", F.expr("substring(block, length(http) + 5)")).alias("payload"),
    )


def inflated(content) -> Iterator[bytes]:
    """The content of gzip members that follow one another, in small parts."""
    view = memoryview(content)
    stream = zlib.decompressobj(GZIP)
    for start in range(0, len(view), CHUNK):
        data = bytes(view[start : start + CHUNK])
        while data:
            yield stream.decompress(data)
            data = stream.unused_data.lstrip(b"\0") if stream.eof else b""
            if stream.eof:
                stream = zlib.decompressobj(GZIP)


def split(parts: Iterable[bytes]) -> Iterator[bytes]:
    """The records of a WARC stream, each with the two line ends after it."""
    held, need = bytearray(), 0
    for part in parts:
        held += part
        while len(held) >= need:
            if not need:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                need = head + 8 + int(re.search(rb"(?im)^content-length:\s*(\d+)", held[:head])[1])
            else:
                yield bytes(held[:need])
                del held[:need]
                need = 0


def deflated(record: bytes) -> bytes:
    return zlib.compress(record, 3, GZIP)


def parsed(record: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Header fields and block of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return [(name.lower(), value.strip()) for name, _, value in fields], rest[:-4]


def _without_last_zero(member: bytes) -> bytes:
    return member[:-1] if member[-1] == 0 else member


def _record(archive: str, content: memoryview, start: int, length: int) -> tuple:
    return archive, start, *parsed(zlib.decompress(content[start : start + length], GZIP))


def member_places(archive: str, content: memoryview) -> Iterator[tuple]:
    """Archive, record id, offset and length of every gzip member; each holds one record."""
    start = 0
    while start < len(content):
        stream, at, head = zlib.decompressobj(GZIP), start, b""
        while not stream.eof:
            text = stream.decompress(content[at : at + CHUNK])
            head = head or text[:4096]
            at += CHUNK
        end = min(at, len(content)) - len(stream.unused_data)
        yield archive, re.search(rb"(?i)warc-record-id:\s*(\S+)", head)[1].decode(), start, end - start
        start = end
        while start < len(content) and content[start] == 0:  # after a member of over 16 MB of text
            start += 1


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole archives by their path below ``folder``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(folder)
    return files.select(F.substring_index("path", f"/{folder.rpartition('/')[2]}/", -1).alias("archive"), "content")


def _archives(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, memoryview]]:
    return ((a.as_py(), memoryview(c.as_buffer())) for batch in batches for a, c in zip(batch["archive"], batch["content"]))


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of about ``most`` bytes of their last column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) if isinstance(row[-1], bytes) else 64
        if size >= most:
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)

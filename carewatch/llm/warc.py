"""Web archives: write pages as WARC records, and read archives back in parallel.

Archives are written and read by Spark's text source, so they can live in any
store that Spark reaches, and large ones are read by several tasks.  A reader
that starts in the middle of a file cannot tell a record's first line from the
same bytes inside a payload.  So tasks report every candidate with the offset
at which its record would end, and pointer jumping from the start of the file
keeps the candidates that real records lead to.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carewatch.session import materialize, new_run_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a binary column: every five hex digits are four base32 digits."""
    groups = [F.lpad(F.lower(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32)), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789abcdefghijklmnopqrstuv", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write one record per row below ``path``.

    Of rows with equal payloads, those with the smallest id are responses; the
    others are revisits that name it and carry no payload.  A NULL payload is
    empty; a NULL id is archived as a response named ``none``; an empty table
    gives archives without records; other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload").cast("binary")))
    firsts = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Narrow and written first: its size is then known, and payloads are shuffled only if it is large.
    copies = materialize(rows.select("id", "digest").join(firsts, "digest").where("id > first").select("id", "digest", "first").distinct())
    marked = rows.join(copies, ["id", "digest"], "left")
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": page_name(F.col("id")),
        "WARC-Target-URI": F.regexp_replace("url", r"\s", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(revisit, page_name(F.col("first"))),
        "WARC-Profile": F.when(revisit, PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    header = F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))
    marked.select(F.concat(F.lit(MAGIC), header, F.lit(END), block).alias("value")).write.option("lineSep", END).text(path)


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in header.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


#: What a text that may begin a record says: its whole length, whether all of it is at hand, and its fields.
DESCRIPTION = "record_bytes bigint, complete boolean, type string, name string, refers_to string, digest string, payload_bytes bigint"


def _length(fields: dict[str, str]) -> int | None:
    """The content length, if it is a plain number that a file can have."""
    said = fields.get("content-length", "")
    return int(said) if re.fullmatch("[0-9]{1,18}", said) else None


def describe(text: bytes) -> tuple:
    """The DESCRIPTION of a text that follows magic bytes; all NULL if it has no usable header."""
    header, found, rest = text.partition(END.encode())
    fields = _fields(header) if found else {}
    content = _length(fields)
    if content is None:
        return (None,) * 7
    http, _, payload = rest[:content].partition(END.encode())
    complete = len(rest) >= content
    digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:"), _length(_fields(http)) or 0
    if complete and fields.get("warc-type") == "response":
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    whole = len(MAGIC) + len(header) + len(END) + content + len(END)
    return whole, complete, fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-refers-to"), digest, size


def candidates(spark: SparkSession, path: str | list[str], keep_text: bool = False) -> DataFrame:
    """Every place of the archives where a record may begin: ``file``, ``offset``, ``successor`` (where it would end), and its DESCRIPTION.

    ``complete`` is false if the content holds magic bytes itself; it then goes
    on in later rows.  With ``keep_text``, also the ``text`` up to the next magic bytes.
    """
    source = spark.read.option("lineSep", MAGIC).text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, last = 0, None
        for batch in batches:
            rows = []
            for text, *block in zip(*(c.to_pylist() for c in (batch.column(0).cast(pa.binary()), *batch.columns[1:])), strict=True):
                start, last = (start if block == last else 0), block
                rows.append((*block, start, len(text) + len(MAGIC), *describe(text), text if keep_text else None))
                start += len(text) + len(MAGIC)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    text, number = pa.string(), pa.int64()
    kinds = [text, number, number, number, number, pa.bool_(), text, text, text, text, number, pa.binary()]
    names = ["file", "block", "start", "bytes", "record_bytes", "complete", "type", "name", "refers_to", "digest", "payload_bytes", "text"]
    found = materialize(source.mapInArrow(parse, f"file string, block bigint, start bigint, bytes bigint, {DESCRIPTION}, text binary"))
    # Blocks of a file follow one another without a gap, so their sums are the offsets at which they begin.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.groupBy("file", "block").agg(F.sum("bytes").alias("_bytes"))
    sums = sums.select("file", "block", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("before"))
    # Magic bytes stand before the text that follows them; what precedes the first of a file is no candidate.
    offset = F.col("before") + F.col("start") - len(MAGIC)
    placed = found.join(sums, ["file", "block"]).withColumn("offset", offset).where("offset >= 0")
    return placed.withColumn("successor", F.col("offset") + F.col("record_bytes")).drop("before", "block", "start", "bytes", *([] if keep_text else ["text"]))


def reachable(found: DataFrame) -> DataFrame:
    """``file`` and ``offset`` of the candidates that the chain of records from offset 0 of their file leads to.

    After k rounds a pointer skips 2**k records and every record up to that
    far is reached, so the rounds grow with the logarithm of a file's records.
    """
    pointers = materialize(found.where("successor is not null").select("file", "offset", "successor"))
    reached = pointers.where("offset = 0").select("file", "offset")
    count = reached.count()
    while True:
        ahead = reached.join(pointers, ["file", "offset"]).select("file", F.col("successor").alias("offset"))
        reached = materialize(reached.unionAll(ahead.join(found.select("file", "offset"), ["file", "offset"])))
        before, count = count, reached.count()
        if count == before:
            return reached
        onward = pointers.select("file", F.col("offset").alias("successor"), F.col("successor").alias("_next"))
        pointers = materialize(pointers.join(onward, ["file", "successor"]).select("file", "offset", F.col("_next").alias("successor")))


def _rejoined(spark: SparkSession, found: DataFrame, reached: DataFrame, broken: DataFrame) -> DataFrame:
    """The DESCRIPTION of records whose payloads hold magic bytes, from all their pieces."""
    files = broken.select("file").distinct()
    places = found.select("file", "offset").join(files, "file").join(reached.withColumn("record", F.col("offset")), ["file", "offset"], "left")
    upto = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    owned = places.select("file", "offset", F.last("record", ignorenulls=True).over(upto).alias("record"))
    owned = owned.join(broken.select("file", F.col("offset").alias("record")), ["file", "record"])
    pieces = candidates(spark, [r["file"] for r in files.collect()], keep_text=True).select("file", "offset", "text").join(owned, ["file", "offset"])
    records = pieces.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("offset", "text"))).alias("pieces"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces in batch.column(0).to_pylist():
                whole = describe(MAGIC.encode().join(pieces))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in whole], batch_names)

    batch_names = [part.split()[0] for part in DESCRIPTION.split(", ")]
    return records.select(F.col("pieces.text").alias("pieces")).mapInArrow(parse, DESCRIPTION)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``: ``name``, ``type``, ``refers_to``, ``payload_bytes`` and ``digest``.

    A response's length and digest are those of the payload as read; a revisit
    has them from the response that it stands for.
    """
    said = ["name", "type", "refers_to", "payload_bytes", "digest"]
    found = materialize(candidates(spark, path))
    reached = reachable(found)
    records = found.join(reached, ["file", "offset"])
    broken = materialize(records.where("not complete").select("file", "offset"))
    whole = records.where("complete").select(said)
    return whole if broken.isEmpty() else whole.unionByName(_rejoined(spark, found, reached, broken).select(said))


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    number = {c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:([^>]*)>', 1) as bigint)") for c in ("name", "refers_to")}
    return read_archives(spark, path).select(
        number["name"].alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), number["refers_to"].alias("refers_to")
    )

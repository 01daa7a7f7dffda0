"""Remove passages that stand earlier in the corpus, to the byte.

Every string of LENGTH bytes has an anchor: the leftmost of its short
substrings with the smallest hash.  Equal strings have equal anchors, so only
strings around anchors that occur more than once are looked at again.  Where
the surroundings of an anchor are equal as a whole, all but the first are
repeats.  Where they differ, the strings around them are named by their
hashes, and all but the first of a name are repeats.

Each task settles what repeats within its own slice of texts.  Only the first
of equal strings there meets those of other slices, so a passage that stands in
very many texts reaches no task with one row for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carewatch.llm.text_arrays import SubstringHashes, byte_column, ragged, slices
from carewatch.session import materialize

#: A repeated string has at least so many bytes.
LENGTH = 100

#: Bytes of an anchor.
ANCHOR = 24

#: Bytes of text that a task looks at together.
SLICE = 1 << 20


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings of LENGTH bytes with a common anchor: text number, first start, number of starts, hash of the anchor, hash of all their bytes."""
    places = len(data) - ANCHOR + 1
    starts = ragged(offsets[:-1], np.maximum(np.diff(offsets) - LENGTH + 1, 0))
    if places <= 0 or not len(starts):
        return (np.empty(0, dtype=np.int64),) * 5
    hashes = SubstringHashes(data)
    every = np.arange(places)
    bits = np.uint64(places.bit_length())
    least = (hashes.of(every, every + ANCHOR) >> bits << bits) | every.astype(np.uint64)
    width, span = 1, LENGTH - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    anchors = (np.minimum(least[starts], least[starts + span - width]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    first, count, anchor = starts[new], np.diff(np.append(new, len(starts))), anchors[new]
    texts = np.searchsorted(offsets, first, side="right") - 1
    return texts, first - offsets[texts], count, hashes.of(anchor, anchor + ANCHOR).view(np.int64), hashes.of(first, first + count + LENGTH - 1).view(np.int64)


def stands_earlier(values: np.ndarray, docs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether each value also stands at an earlier place, in order of document and place."""
    order = np.lexsort((firsts, docs, values))
    later = np.zeros(len(values), dtype=bool)
    later[order[1:]] = values[order[1:]] == values[order[:-1]]
    return later


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Runs whose anchor occurs more than once: ``doc``, ``first``, ``count``, and ``open`` if it must still be looked at string by string.

    Runs that are not open repeat an earlier one as a whole; first occurrences
    without a differing neighbour are left out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, SLICE):
            text, first, count, anchor, around = anchor_runs(*byte_column(batch.column(1)))
            doc = batch.column(0).to_numpy()[text]
            settled = stands_earlier(around, doc, first)
            # A settled run meets no other: it needs no hashes, and is dealt out by its document.
            columns = (doc, first.astype(np.int32), count.astype(np.int32), np.where(settled, doc, anchor))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(around, mask=settled)], ["doc", "first", "count", "anchor", "around"])

    runs = texts.mapInArrow(find, "doc bigint, first int, count int, anchor bigint, around bigint")
    same_anchor, same_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    seen = runs.withColumns({"n": F.count("around").over(same_anchor), "low": F.min("around").over(same_anchor), "high": F.max("around").over(same_anchor)}).where("n > 1 or around is null")
    seen = seen.withColumn("owner", F.min(F.struct("doc", "first")).over(same_run))
    earliest = F.col("around").isNotNull() & (F.col("owner.doc") == F.col("doc")) & (F.col("owner.first") == F.col("first"))
    return seen.where(~earliest | (F.col("low") != F.col("high"))).select("doc", "first", "count", earliest.alias("open"))


def earlier_strings(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The strings of open ``runs`` that also stand earlier in one: per ``doc`` and 64 ``places``, a bit for each start.

    All columns of ``rows`` go through the join, so that Spark shuffles them once for this join and the last one.
    """
    per_doc = runs.where("open").groupBy("doc").agg(F.collect_list("first").alias("firsts"), F.collect_list("count").alias("counts"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, SLICE):
            data, offsets = byte_column(batch.column(1))
            firsts, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            rows = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(2).offsets.to_numpy()))
            starts = ragged(firsts + offsets[rows], counts)
            rows = np.repeat(rows, counts)
            names = SubstringHashes(data).of(starts, starts + LENGTH).view(np.int64)
            doc, first = batch.column(0).to_numpy()[rows], starts - offsets[rows]
            settled = stands_earlier(names, doc, first)
            # Settled strings are dealt out by their document and have their place counted from -1 down.
            yield pa.RecordBatch.from_arrays([*map(pa.array, (doc, np.where(settled, ~first, first).astype(np.int32), np.where(settled, doc, names)))], ["doc", "first", "name"])

    named = rows.join(per_doc, "doc").select("doc", "text", "firsts", "counts", "row").mapInArrow(name, "doc bigint, first int, name bigint")
    place = F.row_number().over(Window.partitionBy("name").orderBy("doc", "first"))
    found = named.withColumn("place", place).where("place > 1 or first < 0").withColumn("first", F.expr("if(first < 0, ~first, first)"))
    return found.groupBy("doc", F.shiftright("first", 6).alias("places")).agg(F.bit_or(F.expr("shiftleft(1L, first & 63)")).alias("bits"))


def set_aside(rows: DataFrame) -> DataFrame:
    """``doc`` and ``copy`` of the documents whose text is that of a smaller id (true), and of ids with several texts (false)."""
    keys = rows.select("doc", F.unhex(F.md5(F.col("text").cast("binary"))).alias("key")).groupBy("doc").agg(F.min("key").alias("key"), F.max("key").alias("other"))
    keys = materialize(keys.select("doc", "key", (F.col("key") != F.col("other")).alias("several")))
    single = keys.where("not several")
    copies = single.join(single.groupBy("key").agg(F.min("doc").alias("earliest")), "key").where("doc > earliest")
    return copies.select("doc", F.lit(True).alias("copy")).unionAll(keys.where("several").select("doc", F.lit(False)))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of LENGTH bytes that also starts earlier.

    Earlier means in a text of a smaller id, or further ahead in the same text.
    Strings overlap freely, and are judged on the texts as given.  Returns the id
    column (as bigint), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs of
    removed bytes), ``kept``, the other bytes in order, and ``row``, a struct of
    all other columns.  A NULL text is empty, and texts shorter than LENGTH stay
    whole.  Repeated rows with one id and text are treated alike.  If an id has
    several texts, these stay whole and are compared with no other.  Rows
    without an id are left out.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_column, text_column)]
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc"), text.alias("text"), F.struct(F.lit(True).alias("_"), *others).alias("row"))
    # Narrow and written first: its size is then known, and texts are shuffled only if it is large.
    aside = materialize(set_aside(rows))
    texts = rows.select("doc", "text").join(aside, "doc", "left_anti").where(F.octet_length("text") >= LENGTH)
    runs = materialize(repeated_runs(texts))
    whole = runs.where("not open").select("doc", F.struct("first", "count").alias("run"), F.lit(None).cast("struct<places:int,bits:bigint>").alias("starts"))
    single = earlier_strings(rows, runs).select("doc", F.lit(None).cast("struct<first:int,count:int>").alias("run"), F.struct("places", "bits").alias("starts"))
    per_doc = whole.unionAll(single).groupBy("doc").agg(F.collect_list("run").alias("runs"), F.collect_list("starts").alias("starts"))
    lists = [F.col("runs.first").alias("firsts"), F.col("runs.count").alias("counts"), F.col("starts.places").alias("places"), F.col("starts.bits").alias("bits")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 4 * SLICE):
            data, offsets = byte_column(batch.column(1))
            out = []
            for row, (copy, *found) in enumerate(zip(*batch.columns[3:], strict=True)):
                text = data[offsets[row] : offsets[row + 1]]
                if copy.as_py() and len(text) >= LENGTH:
                    out.append((len(text), len(text), 1, b""))
                elif not found[0].is_valid:
                    out.append((len(text), 0, 0, text.tobytes()))
                else:
                    firsts, counts, places, bits = (x.values.to_numpy() for x in found)
                    starts, bit = np.nonzero(np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                    begins = np.concatenate([firsts, places[starts] * 64 + bit])
                    ends = np.concatenate([firsts + counts, places[starts] * 64 + bit + 1]) + LENGTH - 1
                    gone = np.cumsum(np.bincount(begins, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1))[:-1] > 0
                    out.append((len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), text[~gone].tobytes()))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True))], names)

    schema = StructType([rows.schema["doc"], rows.schema["row"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    names = schema.names
    joined = rows.join(per_doc.select("doc", *lists), "doc", "left").join(aside, "doc", "left").select("doc", "text", "row", "copy", "firsts", "counts", "places", "bits")
    cleaned = joined.mapInArrow(cut, schema)
    return cleaned.withColumnRenamed("doc", id_column)


def passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from every document, and a digest of what is kept."""
    cleaned = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

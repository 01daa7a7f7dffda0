"""Pack tokenized documents into few sequences of bounded length.

Only the number of documents of each length matters for a packing, and there
are at most ``capacity`` lengths; so the plan is made on that histogram, whose
size does not grow with the corpus.  First the dominance reduction of Martello
and Toth: for a length, the set of one or two companions that is at least as
good as every alternative is fixed for good, for all documents of these lengths
at once.  What is left is packed by best fit, longest first.  Tasks then seat
each document by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carewatch.llm.bpe import encoder, ship_tokenizer
from carewatch.llm.text_arrays import slices
from carewatch.session import materialize

CAPACITY = 2048

#: A kind of sequence (its lengths in order) and how many sequences are of that kind.
Packed = tuple[tuple[int, ...], int]


def dominating_set(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Companions that, beside ``length``, are at least as good as any other choice; None if none is proven so.

    ``counts[n]`` is the number of pieces of length n that are left, the piece
    in question excluded; ``len(counts) - 1`` is the capacity.
    """
    room = len(counts) - 1 - length
    fitting = np.flatnonzero(counts[: room + 1])
    if not len(fitting):
        return ()
    largest = int(fitting[-1])
    smallest = np.repeat(fitting[:3], np.minimum(counts[fitting[:3]], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return (largest,)
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two fit.  The larger of any two is matched by the largest; the smaller one must be matched, too.
    rest = counts.copy()
    rest[largest] -= 1
    second = np.flatnonzero(rest[: room - largest + 1])
    partner = np.where(counts[fitting] > 1, fitting, np.append(fitting[1:], room + 1))
    smaller = fitting[fitting + partner <= room]
    if len(second) and (not len(smaller) or smaller[-1] <= second[-1]):
        return (largest, int(second[-1]))
    return None


def reduce_by_dominance(counts: np.ndarray) -> list[Packed]:
    """Fix dominating sequences, longest lengths first, until no length has one; takes their pieces out of ``counts``."""
    fixed: list[Packed] = []
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                companions = dominating_set(counts, length)
                counts[length] += 1
                if companions is None:
                    break
                lengths, needed = np.unique([length, *companions], return_counts=True)
                # What dominates now does so until one of its lengths runs out.
                times = int((counts[lengths] // needed).min())
                counts[lengths] -= times * needed
                fixed.append(((length, *companions), times))
                changed = True
    return fixed


def best_fit(counts: np.ndarray) -> list[Packed]:
    """Put the pieces, longest first, where they leave the least room."""
    capacity = len(counts) - 1
    open_: dict[int, list[Packed]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in [*sorted(r for r in open_ if r >= length), capacity]:
            kinds = open_.pop(room, []) if room < capacity else [((), left)]
            each = room // length
            for kind, times in kinds:
                full = min(times, left // each)
                part = left - full * each if full < times else 0
                left -= full * each + part
                for number, items in ((full, each), (1 if part else 0, part), (times - full - bool(part) if kind else 0, 0)):
                    if number:
                        open_.setdefault(room - items * length, []).append((kind + (length,) * items, number))
            if not left:
                break
    return [packed for kinds in open_.values() for packed in kinds]


def seats(plan: list[Packed]) -> dict[str, np.ndarray]:
    """The plan as runs of seats, by length and rank: ranks from ``first`` on sit in sequences from ``sequence`` on, all at ``offset``."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for kind, times in plan:
        offset = 0
        for length in kind:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T, strict=True))


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool, id_column: str, text_column: str) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``; one row per piece, with its rank among equal lengths of the same task."""
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task = encoder(tokenizer), TaskContext.get().partitionId()
        table, end, seen = [i.to_bytes(4, "little") for i in range(len(bpe.tokens))], end_id.to_bytes(4, "little"), np.zeros(capacity + 1, dtype=np.int64)
        for batch in slices(batches, 1):
            rows, pieces = [], []
            for row, ids in enumerate(bpe.encode_texts(batch.column(1), table)[1][0]):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row, piece, at // 4, length, zlib.crc32(part), task, int(seen[length])))
                    seen[length] += 1
                    if with_ids:
                        pieces.append(part)
            columns = [pa.array(c, pa.int64()) for c in np.array(rows, dtype=np.int64).reshape(-1, 7).T]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), columns[1].cast(pa.int32()), *columns[2:], *([pa.array(pieces, pa.binary())] if with_ids else [])], names)

    names = ["id", "piece", "start", "length", "ids_crc32", "task", "task_rank", *(["ids"] if with_ids else [])]
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task bigint, task_rank bigint" + ", ids binary" * with_ids
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, with_ids: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` ids.

    Documents longer than that are cut into pieces.  One row per piece: the id
    column, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``, and ``ids`` (little-endian 32-bit) if asked for.  A NULL or
    empty text is a piece of one id; repeated rows are packed each; an empty
    table gives no rows; other columns are ignored.
    """
    pieces = materialize(cut_documents(docs, tokenizer, capacity, end_id, with_ids, id_column, text_column))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    table = seats(reduce_by_dominance(counts) + best_fit(counts))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted((table["length"] << 44) + table["first"], (length << 44) + rank, side="right") - 1
            sequence = table["sequence"][run] + rank - table["first"][run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(table["offset"][run])], names)

    ranked = pieces.join(per_task, ["length", "task"]).withColumn("rank", F.col("task_rank") + F.col("before"))
    kept = ["id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    names = [*kept, "sequence_id", "offset"]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return ranked.select(*kept, "rank").mapInArrow(seat, f"{schema}, sequence_id bigint, offset bigint").withColumnRenamed("id", id_column)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), ship_tokenizer(spark))

"""Find stretches of words that repeat with a short period, and collapse them.

Texts are read word by word.  Every completed block of a power of two words has
a catcher; each word that is appended completes, for every block size, a suffix
that is compared with the one catcher at a distance of one to two block sizes.
Where two neighbouring catchers report the same distance, the text holds a
square, and squares of one distance merge into a run.  The comparisons use
64-bit hashes of the words, and are done for all words of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.llm.text_arrays import SequenceHashes, SubstringHashes, byte_column, ragged, slices, word_spans

#: A run has at least so many periods, and so many words.  The catchers find every run of four periods or more.
LEAST_PERIODS = 4
LEAST_WORDS = 6


def _longest(fits, most: np.ndarray) -> np.ndarray:
    """The largest length up to ``most`` that ``fits``, for each entry; shorter ones fit if a longer one does."""
    low, high = np.zeros(len(most), dtype=np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = fits(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low


def find_runs(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and smallest period of every run, in order.

    ``words`` holds a 64-bit value for each word, ``firsts`` the place of every
    text's first word and the end of the last; no run goes from text to text.
    """
    hashes, sizes = SequenceHashes(words), np.diff(firsts)
    runs, block = [np.empty((3, 0), dtype=np.int64)], 1
    while len(sizes) and LEAST_PERIODS * block <= sizes.max():
        long = np.flatnonzero(sizes >= LEAST_PERIODS * block)
        begins, ends = firsts[long], firsts[long] + sizes[long]
        # The suffixes of ``block`` words, by their first word, and how far back their catcher's block begins.
        counts = ends - begins - 2 * block + 1
        at, text = ragged(begins + block, counts), np.repeat(np.arange(len(long)), counts)
        distance = block + (at - begins[text]) % block
        caught = np.zeros(len(words) + 2 * block + 1, dtype=bool)
        caught[at] = hashes.same(at - distance, distance, block)
        new = caught[at] & caught[at + block] & ~caught[at - block]
        at, period, text = at[new], distance[new], text[new]
        start = at - period
        # The catcher before did not report, so the run begins less than a block earlier.
        back = _longest(lambda n: hashes.same(start - n, period, n), np.minimum(start - begins[text], block - 1))
        ahead = start + 2 * block
        more = _longest(lambda n: hashes.same(ahead, period, n), ends[text] - period - ahead)
        first, length = start - back, back + 2 * block + more + period
        enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        runs.append(np.stack([first, length, period])[:, enough])
        block *= 2
    first, length, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, length, first))
    first, length, period = first[order], length[order], period[order]
    # A run is also found at multiples of its period.
    smallest = (np.diff(first, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    return first[smallest], length[smallest], period[smallest]


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row the id column, ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of at least LEAST_WORDS words and LEAST_PERIODS periods
    that no neighbouring word goes on with; ``runs`` lists start (word number
    from 0), length and smallest period of each, in order.  ``collapsed`` holds
    the words joined by single spaces, of every run only the first period.  NULL
    texts, and those without words, have no runs and an empty ``collapsed``.
    Repeated rows are each returned; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 1 << 20):
            data, offsets = byte_column(batch.column(1))
            starts, ends, firsts = word_spans(data, offsets)
            first, length, period = find_runs(SubstringHashes(data).of(starts, ends), firsts)
            edges = np.bincount(first + period, minlength=len(starts) + 1) - np.bincount(first + length, minlength=len(starts) + 1)
            kept = np.cumsum(edges)[: len(starts)] == 0
            # Kept words one after another, each with one more byte for a space.
            sizes = np.where(kept, ends - starts + 1, 0)
            joined = data[np.minimum(ragged(starts[kept], sizes[kept]), max(len(data) - 1, 0))]
            joined[np.cumsum(sizes[kept]) - 1] = 0x20
            cuts, raw = np.concatenate([[0], np.cumsum(sizes)])[firsts].tolist(), joined.tobytes()
            texts = [raw[a : max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            owner = np.searchsorted(firsts, first, side="right") - 1
            lists = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            entries = pa.StructArray.from_arrays([pa.array(first - firsts[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            columns = [batch.column(0), pa.array(np.diff(firsts)), pa.ListArray.from_arrays(pa.array(lists), entries), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"
    return rows.mapInArrow(scan, kinds).withColumn("collapsed", F.col("collapsed").cast("string")).withColumnRenamed("id", id_column)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(F.try_divide(1000 * length, period)).cast("bigint").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

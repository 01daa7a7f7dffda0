"""Exact Jaccard join of documents on word shingles, with several token orders.

Two sets that are similar enough share a shingle among the first few of both,
whatever order the shingles are put in.  One order, rare shingles first, yields
candidates; those that share no such shingle under further orders are dropped
before whole sets are compared.  Equal texts are compared once, and documents
already known to be connected are not compared again, so a large group of
copies costs one comparison each rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carewatch.llm.components import connected_components
from carewatch.llm.text_arrays import SubstringHashes, blocks, byte_column, mix, ragged, slices, word_spans
from carewatch.session import materialize, short_lived

#: So many of the most frequent shingles are put last in the first order.  This bounds what tasks share; it never changes a result.
FREQUENT = 1 << 17

#: Bits of a set's profile: whether it has an odd number of the shingles with each hash remainder.  Two sets differ in at least as many shingles as their profiles in bits.
CELLS = 512

#: Documents with a common shingle that one task compares with one another; larger groups are split into pairs of parts.
GROUP = 1024

#: Sweeps that connect most of a group of copies before all its pairs are judged, and the others that each sweep pairs a document with.
SWEEPS = 2
NEIGHBOURS = 8


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words; a shorter text is one shingle, one without words has none."""
    data, offsets = byte_column(column)
    for first, last in blocks(offsets, 1 << 20):
        part, ends = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, stops, at = word_spans(part, ends)
        single = SubstringHashes(part, lower=True).of(starts, stops)
        hashes, short = single.copy(), {}
        for k in range(1, words):
            for i in np.flatnonzero(np.diff(at) == k):
                short[i] = hashes[at[i] : at[i] + 1].copy()
            if len(hashes) > k:
                hashes[:-k] = mix(hashes[:-k] * np.uint64(31) + single[k:])
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
            yield short[i] if i in short else np.unique(hashes[a : max(a, b - words + 1)])


def frequent_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The shingles of most documents, rarest first; those of fewer than three documents of a batch are not counted there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 4 << 20):
            found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column(1), words)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[n > 2].view(np.int64)), pa.array(n[n > 2])], ["shingle", "n"])

    totals = texts.mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = totals.orderBy(F.desc("n"), "shingle").limit(FREQUENT).collect()
    return np.array([r["shingle"] for r in reversed(rows)], dtype=np.int64).view(np.uint64)


def prefixes(texts: DataFrame, frequent: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per document ``n``, its ``profile``, and the shingles of its prefix under three orders."""
    order = np.argsort(frequent)
    shared = texts.sparkSession.sparkContext.broadcast((frequent[order], order + 1))  # at most FREQUENT entries

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in slices(batches, 1, 4 << 20):
            out = []
            for found in shingle_sets(batch.column(1), words):
                prefix = len(found) - -(-percent * len(found) // 100) + 1
                place = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
                late = np.where(known[place] == found, rank[place], 0) if len(known) else np.zeros(len(found), dtype=np.int64)
                rare = found[np.lexsort((mix(found), late))[:prefix]] if len(found) else found
                profile = np.packbits(np.bincount((found & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS) & 1 == 1)
                top = ((found >> np.uint64(32)) ^ np.uint64(1 << 31)).astype(np.uint32).view(np.int32)  # in order as signed numbers
                out.append((len(found), profile.tobytes(), rare.view(np.int64), top[:prefix], ~top[::-1][:prefix]))
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc", "n", "profile", "rare", "lowest", "highest"])

    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
    return texts.mapInArrow(rows, "doc bigint, n bigint, profile binary, rare array<bigint>, lowest array<int>, highest array<int>")


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that never cut a run of equal keys, and for each row the first row of its run."""

    def firsts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, dtype=bool)
        new[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.maximum.accumulate(np.where(new, np.arange(table.num_rows), 0))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        first = firsts(table)
        cut = int(first[-1]) if len(first) else 0
        if cut:
            yield table.slice(0, cut), first[:cut]
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, firsts(table)


def candidate_pairs(grouped: DataFrame, percent: int, sweep: int | None = None) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents with a common prefix shingle that may be similar and are in different components.

    A numbered ``sweep`` pairs each document only with a few others of its
    group, which differ from sweep to sweep; without one, all pairs are judged.
    Sizes, the places of the common shingle and the profiles all bound what two
    sets can have in common; no similar pair fails these bounds everywhere.
    A pair is written at its first common shingle, not again at those that follow it in both documents.
    """
    place = F.xxhash64("doc", F.lit(sweep or 0))
    parts = F.ceil(F.col("group_size") / GROUP).cast("int")
    own = F.pmod(F.shiftright(place, 20), parts).cast("int")
    split = grouped.withColumn("part", own)
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)) if sweep is None else F.col("part"))
    keyed = split.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    keys = ["shingle", "low", "high"]
    keyed = keyed.select(*keys, "part", "doc", "n", "pos", "before", "component", "profile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_runs(batches, keys):
            doc, n, pos, earlier, component, part, low, high = (table.column(c).to_numpy() for c in ("doc", "n", "pos", "before", "component", "part", "low", "high"))
            profile = np.frombuffer(b"".join(table.column("profile").to_pylist()), dtype=np.uint64).reshape(-1, CELLS // 64)
            others = np.minimum(np.arange(len(first)) - first, len(first) if sweep is None else NEIGHBOURS)
            sums, at = np.concatenate([[0], np.cumsum(others)]), 0
            while at < len(first):
                upto = max(at + 1, int(np.searchsorted(sums, sums[at] + 200_000, side="right")) - 1)
                y = np.repeat(np.arange(at, upto), others[at:upto])
                x = ragged(np.arange(at, upto) - others[at:upto], others[at:upto])
                at = upto
                different = (100 - percent) * (n[x] + n[y]) // (100 + percent)
                keep = (component[x] != component[y]) & (pos[x] + pos[y] <= different) & (100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y]))
                keep &= ((part[x] != part[y]) | (low[x] == high[x])) & (earlier[x] != earlier[y])
                x, y, different = x[keep], y[keep], different[keep]
                apart = np.bitwise_count(profile[x] ^ profile[y]).sum(axis=1, dtype=np.int64)
                x, y = doc[x[apart <= different]], doc[y[apart <= different]]
                pairs = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)], axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    dealt = keyed.repartition(*keys).withColumn("place", place).sortWithinPartitions(*keys, "place")
    return dealt.mapInArrow(compare, "a bigint, b bigint").distinct()


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """How many shingles two sets at least do not share, by the sorted prefixes of both under one order."""
    end = min(x[-1], y[-1])  # up to here both prefixes are all that their sets hold
    both = np.concatenate([np.unique(p[: np.searchsorted(p, end, side="right")]) for p in (x, y)])
    both.sort()
    return len(both) - 2 * int((both[1:] == both[:-1]).sum())


def verified(pairs: DataFrame, docs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs that also share prefix shingles under the other orders and whose whole sets are similar."""
    with short_lived(pairs.sparkSession) as copy:
        return materialize(_similar_pairs(pairs, docs, texts, words, percent, copy))


def _similar_pairs(pairs: DataFrame, docs: DataFrame, texts: DataFrame, words: int, percent: int, copy: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs of :func:`verified`, not yet computed; ``copy`` writes what several steps read."""

    def ends(found: DataFrame) -> DataFrame:
        return found.select(F.col("a").alias("doc")).unionAll(found.select(F.col("b").alias("doc"))).distinct()

    pairs = copy(pairs)
    orders = copy(docs.select("doc", "n", "lowest", "highest").join(ends(pairs), "doc", "left_semi"))
    left, right = (orders.select(F.col("doc").alias(c), F.col("n").alias(f"n_{c}"), F.col("lowest").alias(f"low_{c}"), F.col("highest").alias(f"high_{c}")) for c in "ab")
    shared = pairs.join(left, "a").join(right, "b").where(F.arrays_overlap("low_a", "low_b") & F.arrays_overlap("high_a", "high_b"))

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            n = (batch.column(2).to_numpy() + batch.column(3).to_numpy()).tolist()
            for i, size in enumerate(n):
                low_a, low_b, high_a, high_b = (batch.column(c)[i].values.to_numpy() for c in range(4, 8))
                low, high = least_difference(low_a, low_b), least_difference(high_a, high_b)
                separate = min(low_a[-1], low_b[-1]) < ~min(high_a[-1], high_b[-1])
                keep.append((100 + percent) * (low + high if separate else max(low, high)) <= (100 - percent) * size)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ordered = shared.select("a", "b", "n_a", "n_b", "low_a", "low_b", "high_a", "high_b")
    chosen = copy(ordered.mapInArrow(bounded, "a bigint, b bigint"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 4 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1), words)], pa.binary())], ["doc", "shingles"])

    sets = copy(texts.join(copy(ends(chosen)), "doc", "left_semi").mapInArrow(whole, "doc bigint, shingles binary"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = chosen.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(similar, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the size of its shingle set and its group: the smallest id that links lead to.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` percent; ASCII letters count as
    lower case.  Returns the id column (as bigint), ``n_shingles`` and
    ``component_id``.  NULL texts and texts without words are empty and linked
    with nothing.  Repeated rows are each returned; rows without an id are
    left out; other columns are ignored.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("doc"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    # Equal texts stand for one another.  Narrow and written first: texts are shuffled only if there are very many copies.
    keyed = rows.select("doc", F.md5(F.col("text").cast("binary")).alias("key"))
    members = materialize(keyed.join(keyed.groupBy("key").agg(F.min("doc").alias("first")), "key").select("doc", "first"))
    copies = materialize(members.where("doc <> first").select("doc").distinct())
    texts = rows.join(copies, "doc", "left_anti")
    with short_lived(docs.sparkSession) as copy:
        found = copy(prefixes(texts, frequent_shingles(texts, words), words, percent))

        places = found.select("doc", F.posexplode("rare").alias("pos", "shingle"))
        places = places.withColumn("group_size", F.count("*").over(Window.partitionBy("shingle"))).where("group_size > 1")
        # The shingle before, of those in several documents.  Where there is none, or an id has several rows, the document's own number stands for it.
        by_place = Window.partitionBy("doc").orderBy("pos")
        single = (F.lag("pos").over(by_place) < F.col("pos")) & F.coalesce(F.lead("pos").over(by_place) > F.col("pos"), F.lit(True))
        before = F.when(single, F.lag("shingle").over(by_place)).otherwise(F.col("doc"))
        grouped = copy(places.join(found.select("doc", "n", "profile"), "doc").withColumn("before", before))
        settled, links = grouped.withColumn("component", F.col("doc")), None
        for sweep in [*range(SWEEPS), None]:
            # Small groups have few pairs: they need no sweep, which saves shuffling them each time.
            judged = settled if sweep is None else settled.where(F.col("group_size") > 2 * NEIGHBOURS)
            more = verified(candidate_pairs(judged, percent, sweep), found, texts, words, percent)
            links = more if links is None else links.unionAll(more)
            groups = connected_components(links)
            settled = grouped.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        sizes = materialize(found.select(F.col("doc").alias("first"), F.col("n").alias("n_shingles")).distinct())
    every = members.join(sizes, "first").join(groups.withColumnRenamed("node", "first"), "first", "left")
    group = F.when(F.col("n_shingles") == 0, F.col("doc")).otherwise(F.coalesce("component", "first"))
    return every.select(F.col("doc").alias(id_column), "n_shingles", group.alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all documents by four-word shingles and a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)

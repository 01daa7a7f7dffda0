"""How filters of a corpus overlap: what each removes in every order they could be applied in.

A document's mask says which filters it fails.  For every order and step the
mask alone decides whether the document is removed there, so each mask has one
wide integer with a field for each of these outcomes.  Documents are counted by
mask in Spark; a part's total is then the sum of its masks' integers, each
times its count, and holds all counters at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits of a counter.  No field can overflow into the next one before a part has 2**63 documents.
FIELD = 64


@lru_cache(maxsize=4)
def packed_outcomes(filters: int) -> list[int]:
    """For every mask an integer whose field k * filters + i is 1 if the document is removed at step i of the k-th order."""
    packed = [0] * (1 << filters)
    for k, order in enumerate(permutations(range(filters))):
        for mask in range(1, 1 << filters):
            step = next(i for i, f in enumerate(order) if mask >> f & 1)
            packed[mask] |= 1 << FIELD * (k * filters + step)
    return packed


def unpacked(total: int, fields: int) -> list[int]:
    raw = total.to_bytes(fields * FIELD // 8, "little")
    return [int.from_bytes(raw[at : at + FIELD // 8], "little") for at in range(0, len(raw), FIELD // 8)]


def audit(masks: DataFrame, names: str, groups: list[str]) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``masks`` has ``part`` (text), ``mask`` (bit i set: fails the i-th filter),
    ``n`` (documents) and a boolean column for each of ``groups``; every filter
    is one letter of ``names``.  Returns one row per part, ``filter_order`` and
    ``step``: ``kept``, ``removed``, ``redundant`` (failing the filter but
    removed earlier), ``unique_fails`` (failing it alone), ``<group>_lost``
    (removed ones in the group) and ``shapley`` (removed by the filter, summed
    over all orders).  Parts without documents have no rows.
    """
    orders = ["".join(order) for order in permutations(names)]
    steps = len(names)
    counters = ["kept", "removed", "redundant", "unique_fails", *(f"{g}_lost" for g in groups), "shapley"]
    per_mask = masks.groupBy("part", "mask", *groups).agg(F.sum("n").alias("n"))

    def count(part: pd.DataFrame) -> pd.DataFrame:
        packed = packed_outcomes(steps)

        def totals(rows: pd.DataFrame) -> list[int]:
            return unpacked(sum(packed[m] * n for m, n in zip(rows["mask"].tolist(), rows["n"].tolist(), strict=True)), len(orders) * steps)

        removed, lost, size = totals(part), [totals(part[part[g]]) for g in groups], int(part["n"].sum())
        # The first filter of an order removes all that fail it, the last one only those that fail no other.
        fails = {order[0]: removed[k * steps] for k, order in enumerate(orders)}
        alone = {order[-1]: removed[(k + 1) * steps - 1] for k, order in enumerate(orders)}
        shapley = dict.fromkeys(names, 0)
        for k, order in enumerate(orders):
            for step, name in enumerate(order):
                shapley[name] += removed[k * steps + step]
        out = []
        for k, order in enumerate(orders):
            kept = size
            for step, name in enumerate(order):
                here = k * steps + step
                kept -= removed[here]
                out.append((part["part"].iloc[0], order, step + 1, kept, removed[here], fails[name] - removed[here], alone[name], *(g[here] for g in lost), shapley[name]))
        return pd.DataFrame(out, columns=["part", "filter_order", "step", *counters])

    # A part has one row for each mask and combination of groups.
    return per_mask.groupBy("part").applyInPandas(count, ", ".join(["part string, filter_order string, step int", *(f"{c} bigint" for c in counters)]))


def corpus_filters(text: Column) -> dict[str, Column]:
    """Filters that judge a text on its own; true: it fails."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def document_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source, failed filters and label, as :func:`audit` takes them.

    The filters are those of :func:`corpus_filters` and, last, that a smaller id
    has the same text.  A NULL text is empty, a NULL source too.  Rows without
    an id are left out; repeated rows are all counted, and are no copies of one
    another.  A document is in a group if any label of its id says so.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    fails = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(corpus_filters(text).values())]
    rows = docs.where("doc_id is not null").select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), sum(fails[1:], fails[0]).alias("mask")
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    good, toxic = (F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))
    keys = ["digest", "part", "mask", "good", "toxic"]
    per_id = rows.join(marks, "doc_id", "left").select("doc_id", "digest", "part", "mask", good, toxic).groupBy("doc_id", *keys).count()
    # Copies are counted before they meet: of each text, a task then sees one row per part and label, however many copies there are.
    alike = per_id.groupBy(keys).agg(F.sum("count").alias("n"), F.min(F.struct("doc_id", "count")).alias("first"))
    alike = alike.withColumn("earliest", F.min("first.doc_id").over(Window.partitionBy("digest")))
    originals = F.when(F.col("first.doc_id") == F.col("earliest"), F.col("first.count")).otherwise(0)
    copy = 1 << len(fails)
    both = F.array(F.struct("mask", originals.alias("n")), F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - originals).alias("n")))
    return alike.select("part", "good", "toxic", F.explode(both).alias("of")).select("part", "good", "toxic", "of.*").where("n > 0")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five corpus filters remove from each source, in all orders."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit(document_masks(docs, labels), "ABCDE", ["good", "toxic"])

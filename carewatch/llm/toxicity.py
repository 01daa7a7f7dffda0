"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight, every term has a short vector; the inner product of two terms'
vectors is the weight of their standing in one text together.  So an insult
next to the mention of a group can count for more than the two alone.  The
model is fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.llm.language import sample_texts
from carewatch.llm.text_arrays import SubstringHashes, blocks, byte_column, slices, word_spans

#: Labelled texts of each class that the model is fitted on (about this many, chosen by a hash of their id).
SAMPLE_TEXTS = 4000

#: Terms are hashed into this many buckets.
BUCKETS = 1 << 20

#: Terms in fewer sampled texts are not weighed: nothing about them can be told from chance.
LEAST_TEXTS = 5

#: Share of the weighed terms that may have been chosen by chance.
FALSE_SHARE = 0.05

#: How often the fitted machine looks for further terms at most.
ROUNDS = 4

#: Length of the terms' vectors.
FACTORS = 8

#: Bytes that end a term: ASCII characters other than letters and digits.
SEPARATORS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


#: A word's first bytes are a term as well, so that inflected and compound forms share one.
STEM_BYTES = 4


def term_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all terms of the texts (words and their stems), and each text's first term (with a last sentinel)."""
    starts, ends, firsts = word_spans(data, offsets, SEPARATORS)
    hashes = SubstringHashes(data, lower=True)
    both = np.stack([hashes.of(starts, ends), hashes.of(starts, np.minimum(ends, starts + STEM_BYTES))], axis=1)
    return (both.ravel() >> np.uint64(44)).astype(np.int64), 2 * firsts


@dataclass
class FactorizationMachine:
    """``term`` maps a bucket to its row of ``weights`` and ``vectors``; the last row stands for all other buckets and is zero."""

    term: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        buckets, firsts = term_buckets(data, offsets)
        terms = self.term[buckets]
        known = np.flatnonzero(terms < len(self.weights) - 1)
        texts = np.searchsorted(firsts, known, side="right") - 1
        pairs = np.unique(texts * np.int64(len(self.weights)) + terms[known])
        texts, terms = pairs // len(self.weights), pairs % len(self.weights)
        n, vectors = len(offsets) - 1, self.vectors[terms]
        linear = np.bincount(texts, self.weights[terms], minlength=n)
        sums = np.stack([np.bincount(texts, v, minlength=n) for v in vectors.T], axis=1)
        squares = np.bincount(texts, (vectors**2).sum(axis=1), minlength=n)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares), -50, 50)))


def beyond_chance(scores: np.ndarray, tests: int = 1) -> np.ndarray:
    """Places of the chi-squared scores (each the largest of ``tests``) that stand out, with at most FALSE_SHARE of them due to chance (Benjamini and Hochberg)."""
    order = np.argsort(-scores, kind="stable")
    chance = np.array([tests * math.erfc(math.sqrt(s / 2)) for s in scores[order].tolist()])
    passed = np.flatnonzero(chance <= FALSE_SHARE * np.arange(1, len(order) + 1) / max(len(order), 1))
    return order[: passed[-1] + 1 if len(passed) else 0]


def presence(rows: np.ndarray, terms: np.ndarray, chosen: np.ndarray, texts: int, n_terms: int) -> np.ndarray:
    """A 0/1 matrix of which texts hold which of the ``chosen`` terms."""
    column = np.full(n_terms, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((texts, len(chosen)), dtype=np.uint8)
    used = column[terms] >= 0
    x[rows[used], column[terms[used]]] = 1
    return x


def telling_alone(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Terms whose presence differs between the classes."""
    with_term, both = np.bincount(terms), np.bincount(terms, labels[rows])
    share = labels.mean()
    return beyond_chance((both - with_term * share) ** 2 / (with_term * share * (1 - share)))


def telling_in_pairs(x: np.ndarray, labels: np.ndarray, width: int = 512) -> np.ndarray:
    """Columns of ``x`` that stand together with another one more often in one class than in the other, whatever each does alone."""
    least, told = 2 * np.log(max(x.shape[1], 2) ** 2), np.zeros(x.shape[1], dtype=bool)
    side = (labels - labels.mean()).astype(np.float32)[:, None]

    def centred(first: int) -> np.ndarray:  # a few columns at a time: as floats, all would take four times the memory
        part = x[:, first : first + width].astype(np.float32)
        return part - part.mean(axis=0)

    for a in range(0, x.shape[1], width):
        one = centred(a) * side
        for b in range(a, x.shape[1], width):
            other = centred(b)
            strong = (one.T @ other) ** 2 > least * ((one**2).T @ other**2)
            if a == b:
                np.fill_diagonal(strong, False)
            told[a : a + width] |= strong.any(axis=1)
            told[b : b + width] |= strong.any(axis=0)
    return np.flatnonzero(told)


def telling_beside(rows: np.ndarray, terms: np.ndarray, error: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Terms that would lessen the machine's ``error`` by a weight of their own or by one beside the terms that it knows."""
    scores = np.zeros(int(terms.max()) + 1)
    for slope in (error, *(error * s for s in sums.T)):
        each = slope[rows]
        scores = np.maximum(scores, np.bincount(terms, each) ** 2 / np.maximum(np.bincount(terms, each**2), 1e-30))
    return beyond_chance(scores, 1 + sums.shape[1])


def fit(rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
    """Fit on texts given as pairs of (text number, bucket of a term in it), each pair once, and a 0/1 label per text.

    Weighed are the terms that tell the classes apart alone or in pairs, and
    then those that do so beside the terms already weighed.  So a rare insult
    counts though most of its pairs were never seen.
    """
    with_term = np.bincount(buckets, minlength=BUCKETS)
    known = np.flatnonzero(with_term >= LEAST_TEXTS)
    chosen = np.empty(0, dtype=np.int64)
    number = np.full(BUCKETS, -1)
    number[known] = np.arange(len(known))
    used = number[buckets] >= 0
    rows, terms = rows[used], number[buckets[used]]
    if 0 < labels.sum() < len(labels) and len(known):
        chosen = telling_alone(rows, terms, labels)
        # Rarer pairs cannot stand out among so many.
        frequent = np.setdiff1d(np.flatnonzero(with_term[known] > 4 * np.log(len(known))), chosen)
        chosen = np.union1d(chosen, frequent[telling_in_pairs(presence(rows, terms, frequent, len(labels), len(known)), labels)])
    for _ in range(ROUNDS):
        weighed = chosen
        x = presence(rows, terms, chosen, len(labels), len(known)).astype(np.float32)
        (bias, weights, vectors), error = descend(x, labels)
        sums = x @ vectors
        del x
        more = np.setdiff1d(telling_beside(rows, terms, error, sums), chosen) if len(chosen) else chosen[:0]
        if not len(more):
            break
        chosen = np.union1d(chosen, more)
    term = np.full(BUCKETS, len(weights), dtype=np.int32)
    term[known[weighed]] = np.arange(len(weights))
    return FactorizationMachine(term, float(bias[0]), np.append(weights, 0.0), np.vstack([vectors, np.zeros(FACTORS)]))


def descend(x: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.05, decay: float = 1e-5) -> tuple[list[np.ndarray], np.ndarray]:
    """Bias, weights and vectors of the columns of ``x``, and the error left at each text."""
    balance = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max(len(labels) - labels.sum(), 1))  # both classes weigh the same
    values = [np.array([-1.0]), np.zeros(x.shape[1]), np.random.default_rng(7).normal(0, 0.05, (x.shape[1], FACTORS))]
    values = [v.astype(np.float32) for v in values]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    error = np.zeros(len(labels), dtype=np.float32)
    for step in range(1, steps + 1 if x.shape[1] else 1):
        bias, weights, vectors = values
        sums = x @ vectors
        raw = bias + x @ weights + 0.5 * ((sums**2).sum(axis=1) - x @ (vectors**2).sum(axis=1))
        error = ((1 / (1 + np.exp(-np.clip(raw, -50, 50))) - labels) * balance).astype(np.float32)
        per_term = error @ x
        slopes = [error.sum(keepdims=True), per_term + decay * weights, x.T @ (error[:, None] * sums) - per_term[:, None] * vectors + decay * vectors]
        for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return values, error


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", per_class: int = SAMPLE_TEXTS) -> FactorizationMachine:
    """Fit on about ``per_class`` labelled texts of each class; unlabelled rows are left out, and an id labelled twice is toxic if one label says so."""
    marked = labels.where(F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label"))
    sampled = F.broadcast(sample_texts(marked, "label", per_class, "id"))  # bounded by ``per_class``
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(sampled, "id").select("label", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 4 << 20):
            buckets, firsts = term_buckets(*byte_column(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.unique(buckets[a:b]).astype("<i4").tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)], pa.binary())], ["label", "terms"])

    found = texts.mapInArrow(terms, "label int, terms binary").collect()
    per_text = [np.frombuffer(r["terms"], dtype="<i4") for r in found]
    rows = np.repeat(np.arange(len(found)), [len(t) for t in per_text])
    return fit(rows, np.concatenate([np.empty(0, "<i4"), *per_text]).astype(np.int64), np.array([r["label"] for r in found], dtype=np.float64))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every row, from its whole text alone.

    NULL and empty texts get the score of a text without telling terms.
    Repeated rows are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by BUCKETS and the terms of the sample

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column(1))
            scores = np.concatenate([np.empty(0), *(shared.value.scores(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in blocks(offsets))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["id", "score", "predicted"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_column)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out from fitting."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")

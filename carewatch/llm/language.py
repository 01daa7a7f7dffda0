"""Language identification by compression: prediction by partial matching.

For each language, a tree of byte contexts of up to three bytes is counted on a
bounded sample of labelled texts.  Its frozen statistics give every byte of a
text an exact code length: the longest known context predicts it, or escapes
to the next shorter one.  The language that codes the text shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carewatch.llm.text_arrays import LOWER_ASCII, blocks, byte_column, slices

#: Texts per language that the context trees are counted on (about this many, chosen by a hash of their id).
SAMPLE_TEXTS = 400

#: Distinct byte symbols of the trees; rarer bytes share one symbol.
SYMBOLS = 64

#: A context of three bytes has statistics of its own if it was seen this often.
LEAST_SEEN = 4

UNDETERMINED = "und"

#: A text is in no learned language if each codes it this many times as long as texts of its own usually are, and SLACK_BITS more.
FAR_LONGER = 2
SLACK_BITS = 64


def letters_only(data: np.ndarray) -> np.ndarray:
    """Bytes with letters in lower case, and every ASCII byte that is no letter as a space."""
    folded = LOWER_ASCII[data]
    upper = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)  # À to Þ in UTF-8
    folded[1:][upper] += 0x20
    folded[(folded < 0x61) | ((folded > 0x7A) & (folded < 0x80))] = 0x20
    return folded


class ContextTrees:
    """Frozen code lengths of a byte after its context, for every language."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        self.usual: np.ndarray | None = None
        folded = {lang: [letters_only(np.frombuffer(t.encode("utf-8"), dtype=np.uint8)) for t in texts] for lang, texts in samples.items()}
        seen = sum((np.bincount(x, minlength=256) for texts in folded.values() for x in texts), np.zeros(256, dtype=np.int64))
        seen[0x20] = seen.max() + 1
        self.symbol = np.full(256, SYMBOLS - 1, dtype=np.uint8)
        frequent = np.argsort(-seen, kind="stable")[: SYMBOLS - 1]
        self.symbol[frequent] = np.arange(SYMBOLS - 1)
        counts = [self._count(folded[lang]) for lang in self.languages]
        own = np.flatnonzero(sum((c.sum(axis=1) for c in counts), np.zeros(SYMBOLS**3)) >= LEAST_SEEN)
        # Rows 0 to SYMBOLS**2 - 1 are the contexts of two bytes, then come those of three.
        self.row = np.tile(np.arange(SYMBOLS**2, dtype=np.int32), SYMBOLS)
        self.row[own] = SYMBOLS**2 + np.arange(len(own))
        lengths = [self._code_lengths(c, own) for c in counts]
        self.lengths = np.stack(lengths, axis=-1).reshape(-1, len(counts)) if counts else np.zeros((0, 0), dtype=np.float32)

    def _symbols(self, folded: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each byte's symbol and the number of its three-byte context; a text is preceded by spaces."""
        symbols = self.symbol[folded].astype(np.int32)
        context = np.zeros(len(symbols), dtype=np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        for back in (3, 2, 1):
            earlier = np.zeros(len(symbols), dtype=np.int32)
            earlier[back:] = symbols[:-back]
            for step in range(back):
                earlier[(starts + step)[starts + step < ends]] = 0
            context = context * SYMBOLS + earlier
        return symbols, context

    def _count(self, texts: list[np.ndarray]) -> np.ndarray:
        """How often each symbol follows each context of three."""
        symbols, context = self._symbols(np.concatenate([np.empty(0, np.uint8), *texts]), np.cumsum([0, *map(len, texts)]))
        return np.bincount(context.astype(np.int64) * SYMBOLS + symbols, minlength=SYMBOLS**4).astype(np.int32).reshape(-1, SYMBOLS)

    def _code_lengths(self, counts: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Bits of each symbol in each row: by its context's counts, or an escape and the shorter context."""
        two = counts.reshape(SYMBOLS, SYMBOLS**2, SYMBOLS).sum(axis=0)
        one = two.reshape(SYMBOLS, SYMBOLS, SYMBOLS).sum(axis=0)
        none = one.sum(axis=0)
        chance = (none + 0.5) / (none.sum() + 0.5 * SYMBOLS)
        chance = self._predict(one, np.broadcast_to(chance, one.shape))
        chance = self._predict(two, np.tile(chance, (SYMBOLS, 1)))
        longest = self._predict(counts[own], chance[own % SYMBOLS**2])
        return -np.log2(np.concatenate([chance, longest])).astype(np.float32)

    @staticmethod
    def _predict(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        total, distinct = counts.sum(axis=1, keepdims=True), np.count_nonzero(counts, axis=1)[:, None]
        whole = np.maximum(total + distinct, 1)
        return np.where(counts > 0, counts / whole, np.where(total > 0, distinct / whole, 1.0) * shorter)

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text in each language."""
        symbols, context = self._symbols(letters_only(data), offsets)
        each = self.lengths[self.row[context].astype(np.int64) * SYMBOLS + symbols]
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            out[filled] = np.add.reduceat(each, offsets[:-1][filled], axis=0, dtype=np.float64)
        return out

    def whole_bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """As :meth:`bits`, and what it takes to tell apart the rare bytes that share a symbol."""
        rare = np.concatenate([[0], np.cumsum(self.symbol[letters_only(data)] == SYMBOLS - 1)])[offsets]
        return self.bits(data, offsets) + np.diff(rare)[:, None] * np.log2(257 - SYMBOLS)

    def learn_usual(self, samples: dict[str, list[str]]) -> None:
        """Set ``usual``, the median bits a byte of each language's texts, coded by trees that were counted on the other half of them."""
        half = ContextTrees({lang: texts[::2] for lang, texts in samples.items()})
        self.usual = np.full(len(self.languages), np.inf)
        for i, lang in enumerate(self.languages):
            others = [t.encode("utf-8") for t in samples[lang][1::2] if t]
            if others:
                offsets = np.cumsum([0, *map(len, others)])
                self.usual[i] = np.median(half.whole_bits(np.frombuffer(b"".join(others), dtype=np.uint8), offsets)[:, i] / np.diff(offsets))

    def unknown(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether each text is in none of the languages; never so before :meth:`learn_usual`.

        Languages with too few texts for a usual length have no say.
        """
        measured = np.isfinite(self.usual) if self.usual is not None else np.zeros(1, dtype=bool)
        if not measured.any():
            return np.zeros(len(offsets) - 1, dtype=bool)
        most = FAR_LONGER * self.usual[measured] * np.maximum(np.diff(offsets), 1)[:, None] + SLACK_BITS
        return (self.whole_bits(data, offsets)[:, measured] > most).all(axis=1)


def sample_texts(labelled: DataFrame, label: str, per_label: int, id_column: str) -> DataFrame:
    """About ``per_label`` rows of every label, the same ones whenever asked: those whose hashed id falls below a share."""
    shares = {r[label]: min(1.0, per_label / r["count"]) for r in labelled.groupBy(label).count().collect()}
    chance = F.pmod(F.xxhash64(F.col(id_column).cast("string"), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)) if shares else None
    return labelled.where(chance < share[F.col(label)]) if shares else labelled.limit(0)


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", per_language: int = SAMPLE_TEXTS, find_unknown: bool = False) -> ContextTrees:
    """Count context trees on about ``per_language`` texts of every language; rows without text or language are left out.

    With ``find_unknown``, texts in no learned language will be told from the others.
    """
    known = labelled.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sample_texts(known, "lang", per_language, "id").select("lang", "text").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    trees = ContextTrees(samples)
    if find_unknown:
        trees.learn_usual(samples)
    return trees


def identify(docs: DataFrame, trees: ContextTrees, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, by its whole text alone.

    ``score`` is the probability of the predicted language if all were equally
    likely before.  Texts that are NULL or hold no letter are ``und`` with score
    0; so is every text if no language was learned, and every text in none of
    them if the trees were trained to find those.  Ties go to the language
    that sorts first.  Columns already named so are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # its size is fixed by SYMBOLS and the number of languages
    kept = docs.drop("lang_pred", "score")
    at = kept.columns.index(text_column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in slices(batches, at, 4 << 20):
            data, offsets = byte_column(batch.column(at))
            picked, scores = [], []
            for first, last in blocks(offsets, 1 << 20):
                part, ends = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                letters = np.concatenate([[0], np.cumsum(letters_only(part) != 0x20)])[ends]
                unsure = np.diff(letters) == 0
                plain = np.concatenate([[0], np.cumsum((part | 0x20 >= 0x61) & (part | 0x20 <= 0x7A) & (part < 0x80))])[ends]
                for i in np.flatnonzero((np.diff(plain) == 0) & ~unsure):  # no ASCII letter: look at the characters
                    unsure[i] = not any(map(str.isalpha, part[ends[i] : ends[i + 1]].tobytes().decode("utf-8", "replace")))
                if not model.languages:
                    picked.append(np.full(last - first, -1))
                    scores.append(np.zeros(last - first))
                    continue
                bits = model.bits(part, ends)
                best = bits.argmin(axis=1)
                unsure |= model.unknown(part, ends)
                share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000.0)).sum(axis=1)
                picked.append(np.where(unsure, -1, best))
                scores.append(np.where(unsure, 0.0, share))
            langs = names[np.concatenate([np.empty(0, np.int64), *picked]).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(np.concatenate([np.empty(0), *scores]))], [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, StructType([*kept.schema]).add("lang_pred", "string").add("score", "double"))


def held_out_quarter(id_column: str = "doc_id") -> Column:
    """Whether a row belongs to the quarter that no language model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(held_out_quarter(), F.lit(False))
    trees = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

Each word has a segment tree whose leaves hold, for every pair of adjacent
symbols, the rank of its merge and its position; the root is then the leftmost
pair of the lowest rank.  A merge changes three leaves, which are carried up to
the root, and the word is done when no pair can be merged.  Words of similar
length are encoded together, one merge of each at a time, with array
operations; every distinct word of a batch is encoded once.

Works from a tokenizer file in JSON with byte-level symbols, an end-of-word
suffix and a normalizer that composes characters, folds white space and lowers
letters.  Gives the same ids as that file does in the tokenizers library.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carewatch.llm.text_arrays import SubstringHashes, blocks, byte_column, ragged, slices, word_spans

#: Bytes with a printable character of their own in byte-level vocabularies.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]

NONE = np.int64(1) << 60

TOKENIZER_FILE = "word_bpe_49k.json"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    others = iter(range(256, 512))
    return [chr(b) if b in set(PRINTABLE) else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def newer_characters() -> np.ndarray:
    """For every code point, whether Python's Unicode version has not assigned it."""
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)])


class PairRanks:
    """Rank of the merge of two symbols, for arrays of pairs (open addressing)."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        bits = max(4, int(len(left)).bit_length() + 3)
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, -1, dtype=np.int64)
        self._ranks = np.full(1 << bits, NONE, dtype=np.int64)
        keys = (left.astype(np.int64) << 32) | right
        slots, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self._keys[slots[todo]] < 0]
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self._keys[slots[placed]] = keys[placed]
            self._ranks[slots[placed]] = placed
            todo = np.setdiff1d(todo, placed)
            slots[todo] = (slots[todo] + 1) & (len(self._keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks, and ``NONE`` where the pair has no merge or a symbol is missing (negative)."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slot(keys)
        found = self._keys[slots]
        ranks = np.where(found == keys, self._ranks[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self._keys) - 1)
            found = self._keys[slots[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return ranks


class BpeEncoder:
    """Encodes texts with the vocabulary and merges of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = dict(model["vocab"]), model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        characters = byte_characters()
        self._byte_ids = np.array([vocab[c] for c in characters], dtype=np.int32)
        self._last_ids = np.array([vocab[c + suffix] for c in characters], dtype=np.int32)
        self._merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        self._ranks = PairRanks(np.array([vocab[a] for a, _ in pairs]), np.array([vocab[b] for _, b in pairs]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab |= self.special
        self.tokens = [""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.tokens[i] = token
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pieces = regex.compile(rf"{split}|\n")
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        sizes = np.where(lengths > 1, 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64), 1)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = np.cumsum(lengths) - lengths
        ids = self._byte_ids[data]
        filled = lengths > 0
        ids[(starts + lengths - 1)[filled]] = self._last_ids[data[(starts + lengths - 1)[filled]]]
        counts = lengths.copy()
        for size in np.unique(sizes[sizes > 1]):
            alike = np.flatnonzero(sizes == size)
            step = max(1, (1 << 18) // int(size))
            for at in range(0, len(alike), step):
                rows = alike[at : at + step]
                self._merge(ids, starts[rows], lengths[rows], int(size))
        kept = ids >= 0
        if len(words):
            sums = np.concatenate([[0], np.cumsum(kept)])
            counts = sums[starts + lengths] - sums[starts]
        return ids[kept], counts

    def _merge(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int) -> None:
        """Merge the symbols of words of up to ``size`` symbols in place; merged-away symbols become -1."""
        n, width, shift = len(starts), size + 1, size.bit_length() - 1
        places = ragged(starts, lengths)
        cells = ragged(np.arange(n) * width, lengths)
        symbols = np.full(n * width, -1, dtype=np.int64)
        symbols[cells] = ids[places]
        grid = np.arange(width, dtype=np.int32)
        after = np.tile(np.minimum(grid + 1, size), n)
        before = np.tile(np.where(grid > 0, grid - 1, size).astype(np.int32), n)
        tree = np.full((n, 2 * size), NONE, dtype=np.int64)
        table = symbols.reshape(n, width)
        ranks = self._ranks(table[:, :-1].ravel(), table[:, 1:].ravel()).reshape(n, size)
        tree[:, size:] = np.where(ranks < NONE, (ranks << shift) | np.arange(size), NONE)
        level = size
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2
        tree, words = tree.ravel(), np.arange(n, dtype=np.int64)
        while True:
            top = tree[words * (2 * size) + 1]
            going = top < NONE
            words, top = words[going], top[going]
            if not len(words):
                break
            row, root = words * width, words * (2 * size)
            left, rank = top & (size - 1), top >> shift
            right = after[row + left]
            new = self._merged[rank].astype(np.int64)
            following = after[row + right]
            symbols[row + left] = new
            symbols[row + right] = -1
            after[row + left] = following
            before[row + following] = left
            previous = before[row + left]
            ranks = self._ranks(np.concatenate([new, symbols[row + previous]]), np.concatenate([symbols[row + following], new]))
            own, other = ranks[: len(words)], ranks[len(words) :]
            node = size + np.concatenate([left, right, np.minimum(previous, size - 1)])
            base = np.concatenate([root, root, root])
            tree[root + size + left] = np.where(own < NONE, (own << shift) | left, NONE)
            tree[root + size + right] = NONE
            real = previous < size
            tree[(root + size + previous)[real]] = np.where(other < NONE, (other << shift) | previous, NONE)[real]
            while node[0] > 1:
                node >>= 1
                at = base + node
                low = base + 2 * node
                tree[at] = np.minimum(tree[low], tree[low + 1])
        ids[places] = symbols[cells]

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks (texts without line feeds) one after another, and the number of ids of each."""
        points = np.frombuffer("\n".join(chunks).encode("utf-32-le"), dtype=np.uint32)
        places = np.flatnonzero(newer_characters()[points])
        if len(places):  # only the tokenizers library knows what these characters are
            newer = np.unique(np.searchsorted(np.flatnonzero(points == 0x0A), places)).tolist()
            known = list(chunks)
            for i in newer:
                known[i] = ""
            ids, counts = self.encode_chunks(known)
            own = [self._library.encode(chunks[i], add_special_tokens=False).ids for i in newer]
            places = np.repeat((np.cumsum(counts) - counts)[newer], [len(x) for x in own])
            counts[newer] = [len(x) for x in own]
            return np.insert(ids, places, [i for x in own for i in x]), counts
        whole = "\n".join(chunks) + "\n"
        if self._special is None or not self._special.search(whole):
            return self._encode_plain(whole)
        parts = [self._special.split(c) for c in chunks]
        plain, counts = self._encode_plain("\n".join(p for ps in parts for p in ps[::2]) + "\n")
        ends, out, sizes, k = np.cumsum(counts), [], [], 0
        for ps in parts:
            n = 0
            for i, p in enumerate(ps):
                new = np.array([self.special[p]], dtype=np.int32) if i % 2 else plain[ends[k] - counts[k] : ends[k]]
                k += 1 - i % 2
                n += len(new)
                out.append(new)
            sizes.append(n)
        return np.concatenate(out), np.array(sizes, dtype=np.int64)

    def _encode_plain(self, whole: str) -> tuple[np.ndarray, np.ndarray]:
        if not unicodedata.is_normalized("NFC", whole):
            whole = unicodedata.normalize("NFC", whole)
        # Letter by letter: a capital sigma never becomes a final one.
        found = np.array(self._pieces.findall(whole.replace("Σ", "σ").lower()), dtype=object)
        codes, pieces = pd.factorize(found)
        ids, counts = self.encode_words([p.encode("utf-8") if p != "\n" else b"" for p in pieces])
        sizes = counts[codes]
        starts = (np.cumsum(counts) - counts)[codes]
        breaks = np.flatnonzero(found == "\n")
        sums = np.cumsum(sizes)[breaks]
        return ids[ragged(starts, sizes)], np.diff(sums, prepend=0)

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode every text of a column, each distinct word once.

        Returns the words' codes in text order, each text's first word (with a
        last sentinel), and the ids of the distinct words with their numbers.
        """
        data, offsets = byte_column(column)
        hashes, spans, firsts, seen = [], [], [np.zeros(1, dtype=np.int64)], 0
        for first, last in blocks(offsets):
            at = offsets[first]
            part = data[at : offsets[last]]
            starts, ends, words = word_spans(part, offsets[first : last + 1] - at)
            hashes.append(SubstringHashes(part).of(starts, ends))
            spans.append(np.stack([starts + at, ends + at]))
            firsts.append(words[1:] + seen)
            seen += len(starts)
        if not seen:
            return np.empty(0, np.int64), np.zeros(len(offsets), np.int64), np.empty(0, np.int32), np.empty(0, np.int64)
        codes, distinct = pd.factorize(np.concatenate(hashes))
        where = np.zeros(len(distinct), dtype=np.int64)
        where[codes[::-1]] = np.arange(seen)[::-1]
        starts, ends = np.concatenate(spans, axis=1)[:, where]
        raw = data.tobytes()
        ids, counts = self.encode_chunks([raw[a:b].decode("utf-8") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        return codes, np.concatenate(firsts), ids, counts

    def encode_texts(self, column: pa.Array, *tables: list[bytes]) -> tuple[np.ndarray, list[Iterator[bytes]]]:
        """Number of ids of each text and, for every table of one byte string per id, each text's strings joined."""
        codes, firsts, ids, counts = self.encode_column(column)
        ends, listed = np.cumsum(counts), ids.tolist()
        total = np.concatenate([[0], np.cumsum(counts[codes])])[firsts]

        def joined(table: list[bytes]) -> Iterator[bytes]:
            words = np.empty(len(ends), dtype=object)
            words[:] = [b"".join([table[i] for i in listed[a:b]]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
            for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
                yield b"".join(words[codes[a:b]].tolist())

        return np.diff(total), [joined(table) for table in tables]


@lru_cache(maxsize=2)
def _encoder(name: str) -> BpeEncoder:
    return BpeEncoder(SparkFiles.get(name))


def ship_tokenizer(spark: SparkSession, folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Send a tokenizer file to all executors; returns the name under which :func:`encoder` finds it."""
    spark.sparkContext.addFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return name


def encoder(name: str) -> BpeEncoder:
    """The encoder of a shipped tokenizer file; loaded once per worker process."""
    return _encoder(name)


def encode_decode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, decode its ids again, and return digests of both.

    One row per input row: the id column, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by spaces) and ``decoded_sha256`` (of the decoded text).
    NULL and empty texts have no tokens.  Repeated rows are kept; other columns
    of ``docs`` are ignored, whatever their names.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        numbers, tokens = [b"%d " % i for i in range(len(bpe.tokens))], [(t + " ").encode("utf-8") for t in bpe.tokens]
        for batch in slices(batches, 1):
            counts, renderings = bpe.encode_texts(batch.column(1), numbers, tokens)
            digest = [pa.array([hashlib.sha256(text[:-1]).hexdigest() for text in texts], pa.string()) for texts in renderings]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), *digest], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_column].dataType.simpleString()
    encoded = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        digests, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    return encoded.withColumnRenamed("id", id_column)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return encode_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), ship_tokenizer(spark))

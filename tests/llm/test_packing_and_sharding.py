import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carewatch.llm.bpe import TOKENIZER_FILE, ship_tokenizer
from carewatch.llm.packing import best_fit, pack, reduce_by_dominance
from carewatch.llm.sharding import balanced_shards

SCHEMA = "doc_id bigint, text string, id int, task string, length int"


def fewest(pieces, capacity):
    """Fewest sequences, by trying every sequence for the first piece."""
    if not pieces:
        return 0
    first, rest = pieces[0], pieces[1:]

    def companions(i, room, chosen):
        yield chosen
        for j in range(i, len(rest)):
            if rest[j] <= room:
                yield from companions(j + 1, room - rest[j], [*chosen, j])

    return 1 + min(fewest([x for j, x in enumerate(rest) if j not in c], capacity) for c in companions(0, capacity - first, []))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=7))
def test_reduction_never_costs_a_sequence(pieces):
    counts = np.bincount(np.array(pieces, dtype=np.int64), minlength=21)
    fixed = reduce_by_dominance(counts)
    rest = np.repeat(np.arange(21), counts).tolist()
    assert all(sum(kind) <= 20 for kind, _ in fixed)
    assert sum(n for _, n in fixed) + fewest(sorted(rest, reverse=True), 20) == fewest(sorted(pieces, reverse=True), 20)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_best_fit_seats_every_piece_once(pieces):
    packed = best_fit(np.bincount(np.array(pieces, dtype=np.int64), minlength=51))
    assert sorted(x for kind, n in packed for x in kind * n) == sorted(pieces)
    assert all(0 < sum(kind) <= 50 for kind, _ in packed)


@pytest.fixture(scope="module")
def rows():
    texts = ["", None, "a b c", "a b c", "word " * 50, "x", "Été — 12 🙂", "long " * 133, *("t " * n for n in range(1, 30))]
    return [(i, t, 0, "same", 1) for i, t in enumerate(texts)] + [(2, "a b c", 0, "same", 1)]


def test_pack_places_whole_documents(spark, rows):
    out = pack(spark.createDataFrame(rows, SCHEMA), ship_tokenizer(spark), capacity=40, with_ids=True).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    expected = sorted((i, (*library.encode(t or "", add_special_tokens=False).ids, 0)) for i, t, *_ in rows)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in out:
        ids = np.frombuffer(r.ids, dtype="<u4")
        assert len(ids) == r.length <= 40 and zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, *ids.tolist()))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0, *(n for _, n in placed)]).tolist()[:-1] and sum(n for _, n in placed) <= 40
    assert len(sequences) <= 1.1 * sum(len(ids) for _, ids in expected) / 40 + 1
    long = sorted(pieces[7])
    assert [p[0] for p in long] == [0, 1, 2, 3] and tuple(x for p in long for x in p[2:]) == dict(expected)[7]
    assert len(pieces[2]) == 2 and len(out) == sum(-(-len(ids) // 40) for _, ids in expected)


def test_pack_of_nothing(spark):
    assert pack(spark.createDataFrame([], SCHEMA), ship_tokenizer(spark)).collect() == []


def test_shards_are_contiguous_and_balanced(spark):
    sizes = [5, 1, 1, 300, 2, 2, 2, 40, 40, 41, *[7] * 200]
    df = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(sizes)], "doc_id bigint, size bigint, shard_name string")
    out = sorted(balanced_shards(df.repartition(5), ["doc_id", "size"], "size", 4).collect(), key=lambda r: (r.shard, r.slot))
    assert [(r.doc_id, r["size"]) for r in out] == sorted((i // 2, n) for i, n in enumerate(sizes))
    totals = defaultdict(list)
    for r in out:
        totals[r.shard].append((r.slot, r["size"]))
    assert sorted(totals) == [0, 1, 2, 3]
    for placed in totals.values():
        assert [s for s, _ in placed] == list(range(len(placed)))
        assert abs(sum(n for _, n in placed) - sum(sizes) / 4) <= 300
    assert balanced_shards(df.limit(0), ["doc_id"], "size", 4).collect() == []

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from carewatch.llm.repeated_passages import remove_repeats
from carewatch.llm.suffix_array import seen_before, suffix_array


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffix_array(symbols):
    assert suffix_array(np.array(symbols, dtype=np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert seen_before(np.array(symbols, dtype=np.int64)).tolist() == [s in symbols[:i] for i, s in enumerate(symbols)]


def brute_force(rows):
    seen, out = set(), []
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((i, len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


def test_removal_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    words = ["ab", "é", "night", "x", "wards", "🙂", "the", "of"]

    def passage(n):
        return " ".join(rng.choice(words, n))

    shared = [passage(int(rng.integers(15, 60))) for _ in range(8)]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "ab" * 300, "a" * 5000, shared[0][:99], shared[0]]
    texts += [" ".join([passage(int(rng.integers(0, 40))), str(rng.choice(shared)), passage(int(rng.integers(0, 10))), str(rng.choice(shared))[int(rng.integers(0, 9)) :]]) for _ in range(60)]
    texts += texts[20:30]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)]
    out = remove_repeats(spark.createDataFrame([(*r, 0, "k") for r in rows], "doc_id bigint, text string, count int, kept string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out) == brute_force(rows)
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_one_id_with_several_texts(spark):
    long = "".join(map(str, range(90)))
    rows = [(1, long, "a"), (2, long, "b"), (2, long + "x", "c"), (3, long, "d"), (3, long, "d"), (None, long, "e")]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string, `n.bytes` string")).collect()
    assert sorted((r.doc_id, r.row["n.bytes"], r.n_removed, len(r.kept)) for r in out) == [(1, "a", 0, 170), (2, "b", 0, 170), (2, "c", 0, 171), (3, "d", 170, 0), (3, "d", 170, 0)]

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from carewatch.llm.periodic_runs import collapse_runs, find_runs, run_digests


def brute_force(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(6, 4 * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return [(start, length, q) for (start, length), q in sorted(found.items(), key=lambda x: (x[0][0], x[1]))]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=12))
def test_runs_equal_brute_force(parts):
    texts = [[w for unit, times in parts[i : i + 4] for w in unit * times] for i in range(0, 12, 4)]
    firsts = np.cumsum([0, *map(len, texts)])
    codes = np.random.default_rng(1).integers(1, 2**63, 3, dtype=np.uint64)[np.array([w for t in texts for w in t], dtype=np.int64)]
    expected = [(start + first, length, q) for t, first in zip(texts, firsts, strict=False) for start, length, q in brute_force(t)]
    assert sorted(zip(*(c.tolist() for c in find_runs(codes, firsts)), strict=True), key=lambda r: (r[0], r[2])) == expected


def test_collapsed_texts(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "a b " * 4, "x " * 20000, "  é é é é é é é", "A a A a A a A a"]
    for _ in range(60):
        parts = [" ".join(rng.choice(["the", "bed", "é", "🙂"], int(rng.integers(1, 9)))) for _ in range(4)]
        texts.append("".join((p + str(rng.choice([" ", "\n", "  "]))) * int(rng.integers(1, 9)) for p in parts))
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(3, "a", "again")]
    out = collapse_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs string")).collect()
    assert len(out) == len(rows)
    for row in out:
        words = [w for w in re.split("[\x20\x09-\x0d]+", texts[row.doc_id] or "") if w]
        runs = brute_force(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "one two"), (3, None)], "doc_id bigint, text string")
    first, second, third = sorted(run_digests(docs).collect())
    assert tuple(first)[:6] == (1, 2, 0, 6, 1, 6000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    assert third.runs_sha256 == third.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert collapse_runs(docs.limit(0)).collect() == []

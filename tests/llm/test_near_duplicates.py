import os
import re

import numpy as np
import pytest

from carewatch.llm.near_duplicates import near_duplicate_groups
from carewatch.session import ensure_checkpoint_dir, local_path


def brute_force(rows, words, percent):
    sets = []
    for i, text in rows:
        found = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append((i, {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()))
    label = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, x in sets:
            for j, y in sets:
                if x and y and label[j] < label[i] and 100 * len(x & y) >= percent * len(x | y):
                    label[i], changed = label[j], True
    return sorted((i, len(x), label[i]) for i, x in sets)


@pytest.mark.parametrize(("words", "percent", "group"), [(4, 85, 1024), (5, 80, 7)])
def test_groups_equal_brute_force(spark, monkeypatch, words, percent, group):
    monkeypatch.setattr("carewatch.llm.near_duplicates.GROUP", group)
    rng = np.random.default_rng(words)
    vocabulary = [f"w{i}" for i in range(400)]
    notice = "this Notice stands in very many of the documents and says nothing about them at all".split()
    texts = [None, "", " \n", "one", "One", "one two", "one two three", "ONE two three", "a b c d", "x " * 5000]
    for _ in range(14):
        base = rng.choice(vocabulary, int(rng.integers(30, 120))).tolist()
        for _ in range(int(rng.integers(1, 14))):
            copy = list(base)
            for at in rng.integers(0, len(copy), int(rng.integers(0, 5))):
                copy[at] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy + notice * int(rng.integers(0, 2))))
    texts += texts[20:40]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)]
    out = near_duplicate_groups(spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, n int, doc string"), words, percent).collect()
    expected = brute_force(rows, words, percent)
    assert sorted(map(tuple, out)) == expected
    assert len({c for _, _, c in expected}) < 0.8 * len(rows)


def test_nothing_and_repeated_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f"), (5, None), (None, "a b")]
    out = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, out)) == [(3, 2, 3), (3, 2, 3), (4, 2, 3), (5, 0, 5)]


def test_an_id_with_two_texts_keeps_the_links_of_both(spark):
    one, two = ([f"{c}{i}" for i in range(60)] for c in "xy")
    rows = [(1, one), (1, two), (2, [*one[:-1], "other"]), (3, ["other", *two[1:]]), (4, one[:30])]
    out = near_duplicate_groups(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["component_id"]) for r in out} == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_shingle_sets_do_not_stay_on_disk(spark):
    folder = os.path.join(local_path(ensure_checkpoint_dir(spark)), "materialized")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    text = " ".join(f"w{i}" for i in range(60))
    out = near_duplicate_groups(spark.createDataFrame([(1, text), (2, text + " end")], "doc_id bigint, text string"))
    assert {r["component_id"] for r in out.collect()} == {1}
    left = {c for name in set(os.listdir(folder)) - before for c in spark.read.parquet(os.path.join(folder, name)).columns}
    assert left and not left & {"rare", "lowest", "profile", "shingles"}

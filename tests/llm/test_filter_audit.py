import re
from collections import Counter
from itertools import permutations

import numpy as np

from carewatch.llm.filter_audit import audit, document_masks, packed_outcomes, unpacked


def failed(rows):
    for i, text, _ in rows:
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        marks = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text))]
        yield "".join(n for n, m in zip("ABCDE", [*marks, any((t or "") == text and j < i for j, t, _ in rows)], strict=True) if m)


def test_equals_filtering_in_every_order(spark):
    rng = np.random.default_rng(8)
    rows = [(1, None, None), (2, "", ""), (3, "Same text", "b"), (9, "Same text", "b"), (4, "Same text", "b"), (4, "Same text", "b"), (10, "Same text", None)]
    for i in range(20, 90):
        n = int(rng.choice([20, 230]))
        words = [f"w{k}" for k in rng.integers(0, int(rng.choice([50, 9000])), n)]
        rows.append((i, " ".join([*words, *[str(rng.choice(["$", "#", "x"]))], *["ABC"] * int(rng.integers(0, 20))]), str(rng.choice(["a", "b", ""]))))
    labels = [(i, int(rng.integers(0, 2)), int(rng.integers(0, 2))) for i in range(1, 60)] + [(61, None, 1)]
    masks = document_masks(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    out = {(r["part"], r["filter_order"], r["step"]): r for r in audit(masks, "ABCDE", ["good", "toxic"]).collect()}
    fails = list(failed(rows))
    assert len(set(fails)) > 8
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    parts = {source or "" for *_, source in rows}
    assert len(out) == 600 * len(parts)
    for part in parts:
        mine = [(i, f) for (i, _, source), f in zip(rows, fails, strict=True) if (source or "") == part]
        shapley = Counter(next(f for f in order if f in fail) for order in permutations("ABCDE") for _, fail in mine if fail)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                lost = [sum(marks.get(i, (False, False))[k] for i, _ in gone) for k in (0, 1)]
                expected = (len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == name for _, f in mine), *lost, shapley[name])
                assert tuple(out[part, order, step])[3:] == expected


def test_counters_do_not_overflow():
    most = (1 << 63) - 1
    assert set(unpacked(packed_outcomes(3)[7] * most, 18)) == {0, most}


def test_no_documents(spark):
    masks = document_masks(spark.createDataFrame([], "doc_id bigint, text string, source string"), spark.createDataFrame([], "doc_id bigint, quality int, toxic int"))
    assert audit(masks, "ABCDE", ["good", "toxic"]).collect() == []

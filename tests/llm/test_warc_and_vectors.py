import base64
import hashlib

import numpy as np

from carewatch.llm.vectors import top_products
from carewatch.llm.warc import MAGIC, read_archives, write_archives


def test_archives_round_trip(spark, tmp_path):
    # Payloads made up to look like records, whole or cut off.
    fake = f"<p>{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n</p>"
    pages = [(i, f"http://x/{i}", f"<html>{i}</html>" * i, "t") for i in range(40)]
    pages += [(50, None, None, "t"), (51, "a b\r\nc", "", "t"), (52, "u", fake, "t"), (53, "u", fake * 3, "t"), (54, "u", fake, "t"), (55, "u", MAGIC, "t"), (56, "u", "é\r\n\r\n😀" * 5000, "t"), (57, "u", "é\r\n\r\n😀" * 5000, "t")]
    pages += [(60 + i, "u", f"{MAGIC}Content-Length: {n}\r\n\r\nx", "t") for i, n in enumerate(["²", "9" * 23, "-1", "٣", ""])]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string, type string").repartition(3), path)
    first, expected = {}, []
    for i, _, html, _ in pages:
        payload = (html or "").encode()
        owner = first.setdefault(payload, i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((f"<urn:page:{i}>", "response" if owner == i else "revisit", None if owner == i else f"<urn:page:{owner}>", len(payload), digest))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (before, "1000", "77"):  # the smaller sizes start tasks inside payloads and magic bytes
        spark.conf.set("spark.sql.files.maxPartitionBytes", size if size != "77" else "777")
        assert sorted(map(tuple, read_archives(spark, path).collect())) == sorted(expected)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_top_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr("carewatch.llm.vectors.BLOCK", 400)
    monkeypatch.setattr("carewatch.llm.vectors.QUERY_BLOCK", 30)
    rng = np.random.default_rng(3)
    centers = rng.normal(0, 0.3, (12, 8))
    vectors = (centers[rng.integers(0, 12, 900)] + rng.normal(0, 0.05, (900, 8))).astype(np.float32)
    vectors[100:400] = vectors[100]  # many equal ones
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [None] * 8, 1), (1002, [float("nan")] * 8, 1), (1003, [float("inf")] * 8, 1)]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, embedding array<float>, score int")
    out = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_products(df, "id % 10 = 0", 5).collect())
    whole = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    expected = []
    for q in range(0, 900, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert out == expected
    assert top_products(df.limit(0), "id % 10 = 0", 5).collect() == []
    assert top_products(df.where("vec_id in (0, 7)"), "id % 10 = 0", 5).count() == 1


def test_unequal_and_repeated_vectors(spark):
    rows = [(0, [1.0, 2.0]), (0, [9.0, 9.0]), (1, [3.0]), (2, [1.0, 1.0]), (3, [1e30, 1.0]), (4, []), (10, [2.0])]
    for parts in (1, 5):
        df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(parts)
        out = sorted(map(tuple, top_products(df, "id % 10 = 0", 5).collect()))
        assert out == [(0, 1, 2, 3 * 65536), (10, 1, 1, 6 * 65536)]

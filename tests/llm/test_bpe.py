import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carewatch.llm.bpe import TOKENIZER_FILE, BpeEncoder, encode_decode, ship_tokenizer

ODD = ["", None, "   ", "Hello, World's 123 ΣΑΣ İ é \u0085x", "<|endoftext|>a b<|startoftext|>", "日本語 テスト 😀😀!!!", "a" * 3000, "é x'll ²³½ ǅ", "a\n\n\tb\x0b\x0c\r"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def own(path):
    return BpeEncoder(path)


def ids_of(own, texts):
    decimal = [b"%d " % i for i in range(len(own.tokens))]
    return [[int(i) for i in ids.split()] for ids in own.encode_texts(pa.array(texts, pa.string()), decimal)[1][0]]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x24FF, exclude_categories=["Cs"]), max_size=40), max_size=4))
def test_same_ids_as_the_library(own, library, texts):
    assert ids_of(own, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_character(own, library):
    # Beyond these planes there are only unassigned and private characters.
    points = [c for c in (*range(0x32400), *range(0xE0000, 0xE0200), *range(0x10FF00, 0x110000)) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{chr(c)}b" for c in points[at : at + 500]) for at in range(0, len(points), 500)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    found = ids_of(own, texts)
    assert [i for i, (x, y) in enumerate(zip(found, expected, strict=True)) if x != y] == []


def test_digests(spark, library):
    rows = [(i, t, 7) for i, t in enumerate([*ODD, *ODD[:4]])]
    out = encode_decode(spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int"), ship_tokenizer(spark)).collect()
    expected = []
    for i, t, _ in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded))))
    assert sorted(map(tuple, out)) == sorted(expected)
    assert encode_decode(spark.createDataFrame([], "doc_id bigint, text string"), ship_tokenizer(spark)).collect() == []

import math
import random
import re
import string

import pytest

from carewatch.llm.credentials import CLASSES, WINDOW, find_secrets, random_stretches, secret_spans

# All credentials here are made up for these tests.
KEY = "k7Qz9vLx2Wp5Rt8Ym3Bn6Hd1"
HEX = "9f86d081884c7d659a2feaa0c55ad015"


def test_entropy_follows_every_window():
    rng = random.Random(3)
    for _ in range(60):
        text = "".join(rng.choice(string.ascii_letters[: rng.randint(2, 52)] + string.digits) for _ in range(rng.randint(WINDOW, 90)))
        covered = set()
        for at in range(len(text) - WINDOW + 1):
            window = text[at : at + WINDOW]
            bits = -sum(window.count(c) / WINDOW * math.log2(window.count(c) / WINDOW) for c in set(window))
            if bits >= 3.77 and re.search("[0-9]", window) and re.search("[A-Za-z]", window):
                covered |= set(range(at, at + WINDOW))
        assert {i for a, b in random_stretches(text, 3.77) for i in range(a, b)} == covered


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (f'é token = "{HEX}" x', [("assign", 2, 43), ("hex", 11, 43)]),
        ("Api_Key:'0123456789ab", [("assign", 0, 21)]),
        ("password=short12345 password=longenough12", [("assign", 20, 41)]),
        # The first match takes the second keyword with it, and is then too short.
        ("token: secret: abcdefghijklmnop", []),
        ("AKIA" + "7" * 13 + " AKIA" + "7" * 14, [("access", 18, 36)]),
        (f"🙂 {KEY}, and", [("entropy", 2, 26)]),
        (f"{KEY}.{KEY}", [("entropy", 0, 24), ("entropy", 25, 49)]),
        ("f" * 15 + " " + "f" * 16, [("hex", 16, 32)]),
        ("a toKen = abcdefghijklmnop", []),  # the Kelvin sign is no K here
    ],
)
def test_spans(text, spans):
    assert secret_spans(text) == spans


@pytest.mark.parametrize("text", ["https://www.hospitals.org/guides/2024/05/17/index", "3F2504E0-4F89-11D3-9A0C-0305E82C3301", "2024-10-01T12:30:45.123456+00:00", "Donaudampfschifffahrtsgesellschaft", "EXAMPLE" + KEY, "g" * 5000 + "1"])
def test_harmless_strings(text):
    assert secret_spans(text) == []


def test_table(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "token=abcdefghijkl", "x"), (3, "token=abcdefghijkl", "x"), (None, KEY, "x"), (4, "word " * 30000 + KEY, "x")]
    out = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, secrets string")).collect()
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in out)
    assert found == [(0, [("entropy", 0, 24)]), (1, []), (2, []), (3, [("assign", 0, 18)]), (3, [("assign", 0, 18)]), (4, [("entropy", 150000, 150024)])]
    assert find_secrets(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    named = find_secrets(spark.createDataFrame([(1, KEY)], "id int, body string"), "id", "body", allowed="k7.*").collect()
    assert [(r.id, r.secrets) for r in named] == [(1, [])]
    assert len(CLASSES) == 3

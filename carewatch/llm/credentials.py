"""Find credentials in texts: by their form, and by how random their characters are.

Three patterns find assignments, access keys and long hexadecimal strings.  For
all other long strings of code characters a window slides over each run of one
character class; its Shannon entropy is kept up to date with the counts of the
one character that enters and the one that leaves.  Windows as random as keys
are reported, unless the string is of a form known to be harmless.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.llm.text_arrays import slices

#: What a credential looks like, in the order in which kinds are listed.  A match counts if its last group has so many characters.
PATTERNS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}

#: The kind of spans that are found by their entropy.
ENTROPY = "entropy"

#: Characters of a window.
WINDOW = 20

#: Character classes, and the bits a character from which a window of each is as random as a key.
CLASSES = {
    "hexadecimal": (re.compile(rf"[0-9A-Fa-f]{{{WINDOW},}}"), 3.0),
    "capitals and digits": (re.compile(rf"[0-9A-Z]{{{WINDOW},}}"), 3.6),
    "base 64": (re.compile(rf"[0-9A-Za-z+/_=-]{{{WINDOW},}}"), 3.9),
}

#: Strings of code characters that may hold a key: long enough, with a digit.
CANDIDATE = re.compile(rf"(?<![0-9A-Za-z+/_=.-])(?=[A-Za-z+/_=.-]*[0-9])[0-9A-Za-z+/_=.-]{{{WINDOW},}}")

#: Harmless forms: UUIDs, dates and times, paths and names of plain words or numbers, placeholders.
ALLOWED = re.compile(
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9TZ+.-]+|([A-Za-z]+|[0-9]+)([+/_=.-]+([A-Za-z]+[0-9]{0,4}|[0-9]+))*[+/_=.-]*|.*(example|sample|placeholder|x{6}|0123456789|abcdefgh).*",
    re.IGNORECASE,
)


def random_stretches(text: str, least_bits: float) -> Iterator[tuple[int, int]]:
    """Maximal stretches of ``text`` covered by windows with digits, letters and an entropy of at least ``least_bits``."""
    weight = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]
    counts: Counter[str] = Counter()
    total, digits, begin, end = 0.0, 0, 0, -1
    for i, c in enumerate(text):
        if i >= WINDOW:
            gone = text[i - WINDOW]
            total -= weight[counts[gone]] - weight[counts[gone] - 1]
            counts[gone] -= 1
            digits -= gone.isdigit()
        total += weight[counts[c] + 1] - weight[counts[c]]
        counts[c] += 1
        digits += c.isdigit()
        if i >= WINDOW - 1 and 0 < digits < WINDOW and math.log2(WINDOW) - total / WINDOW >= least_bits:
            if i - WINDOW + 1 > end:
                if end > 0:
                    yield begin, end
                begin = i - WINDOW + 1
            end = i + 1
    if end > 0:
        yield begin, end


def secret_spans(text: str, allowed: re.Pattern[str] = ALLOWED) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every credential, by start and then kind; patterns of different kinds may overlap."""
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, least)) in enumerate(PATTERNS.items()) for m in pattern.finditer(text) if len(m[m.re.groups]) >= least]
    known = [(start, end) for start, _, end, _ in found]
    for candidate in CANDIDATE.finditer(text):
        if any(start < candidate.end() and candidate.start() < end for start, end in known) or allowed.fullmatch(candidate[0]):
            continue
        spans = sorted({(run.start() + a, run.start() + b) for pattern, bits in CLASSES.values() for run in pattern.finditer(candidate[0]) for a, b in random_stretches(run[0], bits)})
        last = -1
        for start, end in spans:  # stretches of several classes are one secret
            if start >= last:
                found.append((candidate.start() + start, len(PATTERNS), candidate.start() + end, ENTROPY))
            else:
                found[-1] = (*found[-1][:2], max(found[-1][2], candidate.start() + end), ENTROPY)
            last = max(last, end)
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", allowed: str = ALLOWED.pattern) -> DataFrame:
    """Per row the id column and ``secrets``: kind, start and end (exclusive) of every credential, in characters.

    Strings that match ``allowed`` as a whole (letters in either case) are never
    reported for their entropy alone; patterns always count.  NULL and empty
    texts have no secrets.  Repeated rows are each returned; other columns are
    ignored, whatever their names.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        harmless = re.compile(allowed, re.IGNORECASE)
        for batch in slices(batches, 1, 4 << 20):
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text, harmless)] if text else [] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "secrets"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    found = rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, secrets array<struct<kind:string,start:bigint,end:bigint>>")
    return found.withColumnRenamed("id", id_column)


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many credentials of each kind it holds and where they stand."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    by_pattern = F.filter("secrets", lambda s: s["kind"] != ENTROPY)
    return found.select("doc_id", *map(_count, PATTERNS), F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"), _count(ENTROPY))

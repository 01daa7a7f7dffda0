"""Line-first quality rules, as DataFrame expressions only.

Each line of a text is judged by itself, but a sentence may go on over several
lines; lines that fail are removed, and a document that loses too much of its text, or breaks one of two rules on the
whole text, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words, and characters that count as symbols.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Fewest words of a document, and most words, in percent, in repeated windows of WINDOW words.
LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW = 8

#: Most characters, in percent, that may go with removed lines.
MOST_REMOVED = 40

#: The end of a sentence; closing quotes and brackets may follow.
SENTENCE_END = r"""[.!?:;…。！？।]["'”’»)\]]*\s*$"""

#: A line that holds a finished sentence passes even if it ends in a number or a name.
SENTENCE_WITHIN = r"[\p{L}\p{N}][.!?…。！？।]\s"

#: A longer line is broken prose and may go on in the next; a shorter one does if no capital letter follows.
SHORT_LINE = 40

#: A line with more symbols than this for every ten words is markup, not prose.
SYMBOLS_PER_TEN_WORDS = 5

#: Separators between the links of a menu, and lines that are a link by themselves.
MENU_SEPARATORS = r"[|>»•·]"
LINK_LINE = r"(?i)^\s*(?:home|menu|search|log ?in|sign ?(?:in|up)|next|previous|back to top|skip to content|read more|share this)\W*$"

#: Notices that sites repeat on every page.
BOILERPLATE = (
    r"(?i)\b(?:lorem ipsum|cookie (?:policy|settings|preferences)|uses? cookies|terms of (?:use|service)|privacy policy"
    r"|all rights reserved|enable javascript|subscribe to our newsletter|click here)\b"
)


def _line_kind(lines: Column, line: Column, at: Column) -> Column:
    """``B`` for a line without a word, ``F`` if a sentence ends in it, ``C`` if its sentence may go on in the next line, ``X`` if it breaks a rule."""
    markup = 10 * F.regexp_count(line, F.lit(SYMBOLS)) > SYMBOLS_PER_TEN_WORDS * F.regexp_count(line, F.lit(SPACE)) + SYMBOLS_PER_TEN_WORDS
    links = F.regexp_count(line, F.lit(MENU_SEPARATORS))
    menu = (links >= 3) & (F.length(line) <= 40 * (links + 1))
    navigation = menu | ((F.length(line) <= 40) & line.rlike(LINK_LINE))
    boilerplate = (F.length(line) <= 300) & line.rlike(BOILERPLATE)
    finished = F.substring(F.rtrim(line, F.lit(" \t\x0b\f\r")), -12, 12).rlike(SENTENCE_END) | line.rlike(SENTENCE_WITHIN)
    following = F.coalesce(F.get(lines, at + 1), F.lit(""))
    goes_on = following.rlike(r"^\s*[^\s\p{Lu}]") | ((F.length(line) > SHORT_LINE) & following.rlike(r"\S"))
    return F.when(~line.rlike(r"[^\x20\x09-\x0D]"), "B").when(markup | navigation | boilerplate, "X").when(finished, "F").when(goes_on, "C").otherwise("X")


def kept_lines(lines: Column) -> Column:
    """The lines that break neither the punctuation nor the navigation nor the boilerplate rule; those without a word never do.

    A line without the end of a sentence passes if its sentence ends in a later line.
    """
    kinds = F.reverse(F.array_join(F.transform(lines, lambda line, at: _line_kind(lines, line, at)), ""))
    # From the last line to the first: what goes on in a line that passes does so as well.
    passed = F.split(F.reverse(F.regexp_replace(kinds, r"(?<=F)C|(?!^)\GC", "F")), "")
    pairs = F.filter(F.arrays_zip(lines.alias("line"), passed.alias("kind")), lambda pair: pair["kind"].isin("B", "F"))
    return F.transform(pairs, lambda pair: pair["line"])


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Replace ``_words`` by ``n_words`` and ``n_repeat_words``, the words in windows found twice or more, the first included."""
    none = F.array().cast("array<bigint>")
    hashed = docs.withColumn("_words", F.transform("_words", lambda w: F.xxhash64(w))).withColumn("n_words", F.size("_words").cast("bigint"))
    starts = F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))
    hashed = hashed.withColumn("_windows", F.when(F.col("n_words") >= WINDOW, windows).otherwise(none))
    # Where windows repeat, put them in order of content: a repeated one has an equal neighbour.
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    hashed = hashed.withColumn("_windows", F.when(repeats, pairs).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))

    def has_twin(pair: Column, k: Column) -> Column:
        beside = [F.get("_windows", k + step)["h"].eqNullSafe(pair["h"]) for step in (-1, 1)]
        return beside[0] | beside[1]

    hashed = hashed.withColumn("_windows", F.sort_array(F.transform(F.filter("_windows", has_twin), lambda pair: pair["i"])))
    # Each repeated window adds the words up to the next one's start, at most its own.
    added = F.transform("_windows", lambda i, k: F.least(F.coalesce(F.get("_windows", k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(added, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return hashed.withColumn("n_repeat_words", total).drop("_words", "_windows")


def judge(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the measures, ``base_failed``, ``kept`` and ``cleaned`` (the text without failed lines) to every row.

    A NULL or empty text has no words and is not kept; its cleaned text is
    empty.  Repeated rows are judged alike.  Columns of the same names are
    replaced, all others stay.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    own = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "cleaned")
    split = own.withColumns({"_words": F.filter(F.split(text, SPACE), lambda w: w != ""), "_lines": F.split(text, "\n"), "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint")})
    counted = _with_repeated_words(split.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint")))
    lines = counted.withColumns({"_filled": F.filter("_lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")), "cleaned": F.array_join(kept_lines(F.col("_lines")), "\n")})
    measured = lines.withColumn("n_dup_lines", (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("bigint")).drop("_filled", "_lines")
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    loses_much = 100 * F.length("cleaned") < (100 - MOST_REMOVED) * F.length(text)
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & ~loses_much)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

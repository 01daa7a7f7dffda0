import re
import textwrap

from carewatch.llm.quality import judge

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def expected(text):
    """The measures, computed word by word."""
    text = text or ""
    words = [w for w in re.split(f"[{SPACE}]+", text) if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if line.strip(SPACE):
            again += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated), failed


PROSE = "The nurse counted every chart twice before the ward grew quiet and the lamps were turned down for the night."
MORE = "Later that week, a second visit found the same beds filled, and nobody could say why the list had changed at all."


def test_measures_and_verdicts(spark):
    menu = "Home | News | Sport | Weather | Contact | Help"
    texts = [
        None, "", " \n\t", "one two", PROSE + "\n" + MORE, PROSE + "\n" + PROSE + "\n" + MORE, menu + "\n" + PROSE + "\n" + MORE,
        "\n".join([PROSE, *[menu] * 9]), "a b c d e f g h " * 9, "é 😀  x\x0by " * 30, " ".join(f"w{i % 40}" for i in range(90)),
        " ".join(f"*w{i}*" for i in range(90)) + ".", "long " + " ".join(f"v{i}" for i in range(30_000)) + ".",
    ]
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)] * 2
    out = judge(spark.createDataFrame(rows, "doc_id int, text string, kept string, n_words int")).collect()
    assert len(out) == len(rows)
    for r in out:
        if r.doc_id < 12:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(texts[r.doc_id]), r.doc_id
    verdicts = {r.doc_id: r.kept for r in out}
    assert [i for i, kept in sorted(verdicts.items()) if kept] == [4, 6, 12]
    assert {r.cleaned for r in out if r.doc_id in (4, 6)} == {PROSE + "\n" + MORE}
    assert judge(spark.createDataFrame([], "doc_id int, text string")).collect() == []


def test_sentences_over_several_lines(spark):
    long = " ".join(f"{w} and the {w[::-1]} of ward {i}" for i, w in enumerate("nurse chart night visit lamp bed list week".split()))
    wrapped = "\n".join(textwrap.wrap(f"{long}, {PROSE} {long[::-1]}; {MORE}", 60))
    menu = "Opening hours\nHow to find us\nHome | News | Sport | Weather | Contact | Help\n"
    spaced = f"{PROSE}\nThese were the beds that nobody had counted:{' ' * 20}\n\n{MORE}"
    texts = [wrapped, menu + wrapped, wrapped + "\n\nA line that ends in the middle of its own", spaced, "\n".join([*["Opening hours"] * 30, PROSE, MORE])]
    out = {r.doc_id: r for r in judge(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [out[i].cleaned for i in range(5)] == [wrapped, wrapped, wrapped + "\n", spaced, PROSE + "\n" + MORE]
    assert [out[i].kept for i in range(5)] == [True, True, True, True, False]

import numpy as np

from carewatch.llm.language import identify, train as train_languages
from carewatch.llm.toxicity import score_toxicity, train as train_toxicity

ENGLISH = "the house on the hill was quiet while they were thinking of other things that might have been there".split()
GERMAN = "das haus auf dem hügel war still während sie über andere dinge nachdachten die nicht dort gewesen sein könnten".split()


def texts(words, n, seed, length=25):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words, length)) + "." for _ in range(n)]


def test_language(spark):
    known = [(i, t, "en") for i, t in enumerate(texts(ENGLISH, 60, 1))] + [(100 + i, t, "de") for i, t in enumerate(texts(GERMAN, 60, 2))]
    trees = train_languages(spark.createDataFrame([*known, (900, None, "en"), (901, "x", None)], "doc_id int, text string, lang string"), per_language=30)
    assert trees.languages == ["de", "en"]
    new = [(t, "en") for t in texts(ENGLISH, 40, 3, 8)] + [(t, "de") for t in texts(GERMAN, 40, 4, 8)] + [(" ".join(GERMAN * 3000), "de")]
    new += [(None, "und"), ("", "und"), ("12 34 !?", "und"), ("—", "und"), ("ÜBER DAS HAUS WAR DIE NACHT", "de")]
    out = identify(spark.createDataFrame([(t, want, 0) for t, want in new * 2], "text string, want string, score int"), trees).collect()
    assert len(out) == 2 * len(new) and all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in out)
    nothing = train_languages(spark.createDataFrame([], "doc_id int, text string, lang string"))
    assert [tuple(r) for r in identify(spark.createDataFrame([("a b",)], "text string"), nothing).collect()] == [("a b", "und", 0.0)]
    assert identify(spark.createDataFrame([], "text string"), trees).collect() == []


def test_toxicity_learns_a_pair_of_terms(spark):
    # Made up for the test: neither "knave" nor "islanders" is toxic alone, the two together are.
    rng, rows, labels = np.random.default_rng(5), [], []
    for i, text in enumerate(texts(ENGLISH, 1500, 6)):
        insult, group = map(bool, rng.random(2) < 0.5)
        rows.append((i, text + " knave" * insult + " Islanders!" * group))
        labels.append((i, int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    model = train_toxicity(docs.where("doc_id >= 300"), spark.createDataFrame([*labels, (5000, 1), (7, None)], "doc_id int, toxic int"))
    out = score_toxicity(docs.unionAll(spark.createDataFrame([(-1, None), (-2, "")], docs.schema)), model).collect()
    wrong = [r.doc_id for r in out if 0 <= r.doc_id < 300 and r.predicted != labels[r.doc_id][1]]
    assert len(out) == 1502 and not wrong and all(0 <= r.score <= 1 for r in out)
    assert {r.predicted for r in out if r.doc_id < 0} == {0}
    untrained = train_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id int, toxic int"))
    assert score_toxicity(docs.limit(3), untrained).count() == 3


def test_toxicity_learns_many_rare_pairs(spark):
    # Made up for the test: of 40 insults and 40 groups, toxic texts hold one of each, all others only one or the other.
    rng, rows, labels = np.random.default_rng(8), [], []
    for i, text in enumerate(texts(ENGLISH, 8600, 9)):
        toxic, insult, group = i % 2, f" {rng.integers(40)}knave", f" {rng.integers(40)}islanders"
        rows.append((i, text + (insult + group if toxic else insult if rng.random() < 0.5 else group)))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    model = train_toxicity(docs.where("doc_id >= 600"), spark.createDataFrame(labels, "doc_id int, toxic int"))
    right = [r.predicted == labels[r.doc_id][1] for r in score_toxicity(docs.where("doc_id < 600"), model).collect()]
    assert np.mean(right) > 0.97


def test_toxicity_learns_terms_that_tell_nothing_alone(spark):
    # Made up for the test: either word is in half of the texts of both classes; toxic texts hold both or neither.
    rng = np.random.default_rng(10)
    held = rng.random((2000, 2)) < 0.5
    rows = [(i, text + " knave" * int(a) + " Islanders!" * int(b), int(a == b)) for i, (text, (a, b)) in enumerate(zip(texts(ENGLISH, 2000, 11), held, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = train_toxicity(docs.where("doc_id >= 300"), docs)
    right = [r.predicted == rows[r.doc_id][2] for r in score_toxicity(docs.where("doc_id < 300"), model).collect()]
    assert np.mean(right) > 0.97

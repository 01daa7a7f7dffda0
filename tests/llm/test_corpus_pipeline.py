import os
import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_classifiers import ENGLISH, GERMAN, texts

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_stages_hand_documents_on(spark):
    docs = spark.read.parquet(f"{ODD}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, ODD))
        assert kept.columns == docs.columns and [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema], name
        assert 0 < kept.count() < before or name == "repeated passages", name
        assert kept.where("text is null").isEmpty()
        docs, before = kept, kept.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, ODD)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_an_empty_table(spark):
    docs = spark.read.parquet(f"{ODD}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, ODD).count() == 0


def test_languages_decide(spark):
    finnish = "tämä kirjoitus ei kuulu mihinkään opittuun kieleen joten se jää pois kokoelmasta kokonaan".split()
    rows = [(i, t, "en") for i, t in enumerate(texts(ENGLISH, 40, 1))] + [(100 + i, t, "de") for i, t in enumerate(texts(GERMAN, 40, 2))]
    new = [(200, texts(ENGLISH, 1, 3)[0], None), (201, texts(GERMAN, 1, 4)[0], None), (202, texts(finnish, 1, 5)[0], None), (203, "Съешь же ещё этих мягких булок, да выпей чаю.", None), (204, "12 !", None)]
    docs = spark.createDataFrame(rows + new, "doc_id int, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_languages(spark, docs, "").collect()}
    assert kept == {i: lang for i, _, lang in rows} | {200: "en", 201: "de"}
    # A language with a single text says nothing about what is usual in it.
    rare = docs.unionByName(spark.createDataFrame([(300, "Det er en lampe.", "da")], docs.schema))
    assert 202 not in {r.doc_id for r in corpus_pipeline.known_languages(spark, rare, "").collect()}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_languages(spark, unlabelled, "").count() == len(rows) + 4


def test_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(1, "The lamps were turned down."), (2, "night " * 3000)], "doc_id int, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len(packed) > 2 and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)

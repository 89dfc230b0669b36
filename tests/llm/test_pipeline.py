import datetime as dt
import os

import corpus_pipeline
from pantry.llm import decontamination, toxicity


def test_stages_take_effect_and_keep_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == before.columns
        sizes.append(docs.count())
    assert before.count() > sizes[0] > sizes[1] == sizes[2] > sizes[3] > 0.5 * before.count()
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert decontamination.find_matches(docs, benchmark).where("size(matches) > 0").count() == 0
    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == sizes[3]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, score string")
    field = toxicity.Field({}, -9.0, toxicity.np.zeros((2, 2)))
    assert toxicity.score_toxicity(docs, field).count() == 0
    assert corpus_pipeline.cut_repeated_passages(spark, docs, "").count() == 0


def test_extra_columns_stay_as_they_are(spark):
    """Names that clash with results or need quotes, and values that JSON may cut."""
    time = dt.datetime(2020, 1, 2, 3, 4, 5, 678901)
    rows = [(1, "some plain words here", 0.5, "x", time, None), (2, None, None, None, None, time)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, `own score` string, `a.b` timestamp, matches timestamp_ntz")
    field = toxicity.Field({}, -9.0, toxicity.np.zeros((2, 2)))
    stages = [
        lambda plain: toxicity.score_toxicity(plain, field).where("score < 1"),
        corpus_pipeline.simhash.drop_near_duplicates,
        corpus_pipeline.substring_dedup.remove_repeated_passages,
        lambda plain: decontamination.remove_contaminated(plain, spark.createDataFrame([("q", "other")], "item_id string, text string")),
    ]
    for stage in stages:
        done = corpus_pipeline.with_own_columns(docs, stage)
        assert done.columns == docs.columns
        assert [tuple(r)[2:] for r in done.orderBy("doc_id").collect()] == [r[2:] for r in rows]

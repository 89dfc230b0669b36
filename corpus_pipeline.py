"""Turn crawled documents into packed training sequences.

Each stage takes what the one before kept: toxic documents go, one document of
each group of near-duplicates stays, passages that repeat earlier text are cut
out, documents that hold benchmark passages go, and the rest is packed.

A stage is a function of (spark, docs, data_dir) and all but the last return
the columns of their input.  ``run`` writes every stage's result to the shared
folder, so a later failure repeats no earlier stage's work within the run.
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm import decontamination, packing, simhash, substring_dedup, toxicity
from pantry.sources.storage import materialize
from pantry.sources.tables import read_table


def with_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``stage`` returns, with the columns of ``docs`` whatever their names are."""
    plain = [name if name in ("doc_id", "text") else f"column {k}" for k, name in enumerate(docs.columns)]
    return stage(docs.toDF(*plain)).select(*plain).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the threshold, by a model fitted on the labelled ones."""
    field = toxicity.fit_on_labels(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    clean = F.col("score") < toxicity.THRESHOLD
    return with_own_columns(docs, lambda plain: toxicity.score_toxicity(plain, field).where(clean))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return with_own_columns(docs, simhash.drop_near_duplicates)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the words that repeat earlier ones; n_chars follows the text."""
    cut = with_own_columns(docs, substring_dedup.remove_repeated_passages)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_own_columns(docs, lambda plain: decontamination.remove_contaminated(plain, benchmark))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in the sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the last stage's."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

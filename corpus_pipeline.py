"""Prepares a training corpus from raw documents, stage by stage.

Poor documents go, one document of each group of near-duplicates stays, documents that
hold benchmark items go, secrets are blanked out, and the sources are mixed to their target
weights. Every stage is written as Parquet before the next reads it, so a lost executor or
a restart never costs more than the stage at hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from bizspark.llm.decontaminate import question_and_answer, without_contaminated
from bizspark.llm.mixing import mixed_documents
from bizspark.llm.quality_model import good_documents
from bizspark.llm.secrets import without_secrets
from bizspark.llm.simhash import without_near_duplicates
from bizspark.session import output_root
from bizspark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_contaminated(docs, question_and_answer(read_table(spark, sf_dir, "benchmark")))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return without_secrets(docs, length="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: each document as often as its source's weight asks for."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", blank_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the mix.

    The result of each stage stays in a folder of this run under ``spark.checkpoint.dir``.
    """
    folder = os.path.join(output_root(spark), "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for k, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"{k}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

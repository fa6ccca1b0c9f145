"""Cleans a corpus for training: ``run(spark, source_dir)`` applies every stage of ``STAGES`` in turn.

A stage takes the session, the documents its predecessor kept and the folder with
the other tables. Toxic documents go, one document of each group of near-duplicates
stays, copies of benchmark items go, personal data is masked, and the sources are
put in an order that keeps their target weights throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.decontamination import drop_contaminated
from pricewise.llm.mixing import mix, tempered_weights
from pricewise.llm.near_duplicates import drop_near_duplicates
from pricewise.llm.personal_data import fit_personal_data, mask_personal_data
from pricewise.llm.store import stored
from pricewise.llm.toxicity import fit_toxicity, score_toxicity
from pricewise.llm.words import unused_name

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that a classifier trained on ``labels`` gives a toxicity below ``TOXIC``."""
    model = fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    score = unused_name(docs, "toxicity")
    return score_toxicity(docs, model, score).filter(F.col(score) < TOXIC).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles."""
    return drop_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that hold no item of ``benchmark``, whole or edited."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mask_people(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind and ``n_chars`` brought up to date."""
    masked = mask_personal_data(docs, fit_personal_data(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents in training order, sources weighted by the square root of their size."""
    return mix(docs, tempered_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_people),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """``documents`` after all stages, each written as Parquet before the next one reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs

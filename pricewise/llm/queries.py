"""Each corpus operator applied to whole tables: functions taking ``(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, exact_search, infilling, language_model, mixing, near_duplicates, neighbours, pages, token_counts, toxicity, whitening
from . import personal_data as personal_data_
from .store import stored


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document's id puts it into fold ``fold``; a null id is in none."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(remainder == fold, F.lit(False))


def _whole_vectors(spark: SparkSession, source_dir: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` of every embedding without null or non-finite parts; each part c becomes floor(scale * c)."""
    part = F.transform("embedding", lambda c: c.cast("double"))
    rows = _table(spark, source_dir, "embeddings").select("vec_id", part.alias("vector")).filter("vector is not null")
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.filter(finite).withColumn("vector", F.transform("vector", lambda c: F.floor(scale * c)))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates: 3-word shingles, 85% of the union shared."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"), words=3, percent=85)


def benchmark_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that copies an item of ``benchmark``, whole or edited, with the item and the score."""
    return decontamination.contaminated_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never sees the labels of the held-out third."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").filter(~_in_fold(3, 1))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", _in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order in which documents are read for training, small sources lifted by the square root of their size."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def document_tokens(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document; ``vocabulary`` is a SentencePiece model file, by default the one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, source_dir, "documents")
    return token_counts.count_tokens(docs, token_counts.fit_vocabulary(docs, path))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every web page."""
    table = _table(spark, source_dir, "pages")
    return pages.extract_text(table, pages.fit_pages(table))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document, from a language model that never sees the held-out seventh."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = language_model.fit_language_model(docs.filter(~_in_fold(7, 2)))
    scored = language_model.score_texts(docs, model, {"held_out": _in_fold(7, 2)})
    return scored.withColumn("train_tokens", F.lit(model.n_tokens).cast("bigint"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns match, and all spans found."""
    docs = _table(spark, source_dir, "documents")
    found = personal_data_.find_personal_data(docs, personal_data_.fit_personal_data(docs))
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, by inner product."""
    return neighbours.nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut between lines for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    cut = infilling.fill_in_middle(_table(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "infilled.*")
    rebuilt = infilling.restored(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256")
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 exact nearest neighbours of every fiftieth embedding, by inner product in steps of 1/256."""
    return exact_search.exact_neighbours(_whole_vectors(spark, source_dir, 256), F.col("vec_id") % 50 == 0, k=5)


def whitened_vectors(spark: SparkSession, source_dir: str, components: int = 8) -> DataFrame:
    """The embeddings on their first principal components, one row for each, and each row's distance from the mean.

    Parts count in whole steps of 1/1024 above a common offset. ``deviation`` is the exact
    squared distance, times the squared number of rows; it is null where it exceeds a bigint.
    """
    lifted = F.transform("vector", lambda x: x + 100_000)
    rows = stored(whitening.complete_vectors(_whole_vectors(spark, source_dir, 1024).withColumn("vector", lifted)))
    model = whitening.fit_whitening(rows)
    if model is None:
        empty = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], empty)
    n, sums = F.lit(model.rows).cast("bigint"), F.lit([int(s) for s in model.sums]).cast("array<bigint>")
    squares = F.zip_with("vector", sums, lambda x, s: F.try_multiply(n * x - s, n * x - s))
    deviations = F.aggregate(squares, F.lit(0).cast("bigint"), F.try_add)
    white = whitening.whiten(rows.withColumn("deviation", deviations), model, components)
    at = F.col("component") + 1
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened")).select(
        F.col("vec_id").cast("bigint"),
        at.cast("int").alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(model.explained()).cast("array<double>"), at).alias("explained"),
        F.lit(whitening.whitening_error(rows, model, components)).cast("double").alias("identity_error"),
    )

"""From raw documents to training tokens, in five stages.

Every stage takes all documents that the one before it kept and is written before the next one reads it:
texts without a recognisable language go, one document of each group of near duplicates stays, documents
that hold benchmark items go, secrets are masked, and the texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import bpe, decontamination, language, near_duplicates, secret_scan
from pitwall.llm.text_arrays import bound_batches
from pitwall.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop null texts, texts without letters and those unlike all learned texts of their best language; fill in missing languages.

    Without any labelled text there is nothing to learn from, and texts with letters stay as they are.
    """
    bound_batches(spark)
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    docs = docs.withColumn("__found", model.predict(F.col("text"))).where("__found.familiar")
    return docs.withColumn("lang", F.coalesce("lang", "__found.lang")).drop("__found")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    bound_batches(spark)
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    bound_batches(spark)
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    bound_batches(spark)
    return secret_scan.redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's ``token_ids`` and ``n_tokens``; ``text`` is what the ids decode to."""
    bound_batches(spark)
    docs = docs.withColumn("__coded", bpe.round_trip(F.col("text"), bpe.read_vocabulary()))
    return docs.withColumns({"text": F.col("__coded.text"), "token_ids": F.col("__coded.ids"), "n_tokens": F.size("__coded.ids").cast("long")}).drop("__coded")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is kept as Parquet in the session's shared folder."""
    out, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{out}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Turn raw documents into a tokenised training mixture, one stage after another.

Each stage takes the documents that the one before kept, as a table it reads
from the shared working folder, and all but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.jobs import default_tokenizer
from txnrisk.llm.mixture import mix_sources
from txnrisk.llm.near_duplicates import drop_near_duplicates
from txnrisk.llm.secret_scan import redact_secrets
from txnrisk.llm.stored import stored
from txnrisk.llm.tokenizer import encode_documents
from txnrisk.llm.toxicity import fit_toxicity, score_toxicity
from txnrisk.plans.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, judged by all labelled documents."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts and count their characters anew."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more, and shuffle them."""
    return mix_sources(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids; the text becomes what they decode to, so that both agree."""
    return encode_documents(docs, default_tokenizer(), decoded="text").select(*docs.columns, (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

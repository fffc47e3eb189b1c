"""Named jobs over a folder of tables: one row of results for each document or vector."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.chat_windows import format_conversations, new_turns, target_texts
from txnrisk.llm.fingerprints import fingerprint_documents
from txnrisk.llm.language import fit_languages, identify_languages
from txnrisk.llm.mixture import mix_sources
from txnrisk.llm.near_duplicates import near_duplicate_classes
from txnrisk.llm.private_data import KINDS as PRIVATE_KINDS
from txnrisk.llm.private_data import find_private_data, fit_span_judge
from txnrisk.llm.secret_scan import find_secrets
from txnrisk.llm.shards import shard_documents
from txnrisk.llm.source_divergence import source_divergence
from txnrisk.llm.stored import stored
from txnrisk.llm.tokenizer import encode_documents
from txnrisk.llm.toxicity import fit_toxicity, score_toxicity
from txnrisk.llm.vector_codes import encode_vectors
from txnrisk.llm.vector_duplicates import near_duplicate_vectors
from txnrisk.plans.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a held-out fold, by the CRC-32 of its id's digits."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def _span_text(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text and decode it again, with digests of the ids and of the decoded text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    docs = encode_documents(docs, default_tokenizer(), decoded="decoded")
    return docs.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every text: counts by kind, and all spans."""
    base = ("assign", "access", "hex")
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("base", F.filter("secrets", lambda s: s["kind"].isin(*base))).select(
        "doc_id", *map(count, base), F.sha2(_span_text("base").cast("binary"), 256).alias("base_sha256"),
        _span_text("secrets").alias("spans"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text, learnt from the labelled documents outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~_in_fold("doc_id", 5, 0))
    scored = score_toxicity(docs, fit_toxicity(docs, labels), score="score")
    return scored.select("doc_id", _in_fold("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that each source weighs the square root of its size, in random order."""
    return mix_sources(_table(spark, data_dir, "documents"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicate_classes(_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicates_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with equal labels."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40 along a Hilbert curve over language, source and size."""
    return shard_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every text, compared with an edited copy and with the next document."""
    return fingerprint_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learnt from the documents outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~_in_fold("doc_id", 4, 2)))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def private_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text: counts by kind, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_private_data(docs, fit_span_judge(docs)).select("doc_id", "private")

    def count(kind: str) -> Column:
        return F.size(F.filter("private", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("private", lambda s: s["kind"].isin(*PRIVATE_KINDS))
    return found.withColumn("base", base).select(
        "doc_id", *map(count, PRIVATE_KINDS), F.sha2(_span_text("base").cast("binary"), 256).alias("base_sha256"),
        _span_text("private").alias("spans"))


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source compared with the others of its language, and the terms it overuses."""
    return source_divergence(_table(spark, data_dir, "documents"))


def conversations_as_windows(turns: DataFrame) -> DataFrame:
    """Format conversations as training texts, and sum up what these texts say when read back."""
    windows = format_conversations(turns).withColumn("turns", new_turns()).withColumn("learnt", target_texts())
    read = windows.select(
        "conv_id", F.size("turns").alias("n"), F.length("formatted").alias("chars"), F.struct(
            "stretch", "window", F.array_join(F.transform("turns", lambda t: F.concat(
                t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join("learnt", "").alias("learnt")).alias("read"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.array_sort(F.collect_list("read")).alias("read"))
    turns_text, learnt = (F.array_join(F.col("read")[field], "") for field in ("turns", "learnt"))
    return whole.select(
        "conv_id", "n_turns", F.sha2(turns_text.cast("binary"), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")


def codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte code of every embedding, with its error and that of all embeddings of its label."""
    found, books = encode_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    found = stored(found, "vector-codes")
    of_labels = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for part in books.entries for x in part.ravel().tolist()).encode()).hexdigest()
    return found.join(of_labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

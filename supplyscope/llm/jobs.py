"""One job per corpus query: ``job(spark, data_dir) -> DataFrame`` over the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm import (
    decontamination,
    line_dedup,
    line_quality,
    merkle,
    repetition,
    sentencepiece_codec,
    token_store,
    toxicity,
    vector_codes,
    warc_store,
)
from supplyscope.llm.jaccard_join import similar_documents
from supplyscope.llm.near_duplicates import near_duplicate_groups
from supplyscope.llm.repeated_bytes import remove_repeated_bytes
from supplyscope.llm.rows import share_package
from supplyscope.session import work_folder


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece vocabulary and decode it again."""
    docs = _read(spark, data_dir, "documents")
    return sentencepiece_codec.round_trip(docs, tokenizer_file("piece_bpe_32k.model"))


def token_binary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a compact binary store and report what it reads back."""
    folder = work_folder(spark, "token_store")
    docs = _read(spark, data_dir, "documents")
    token_store.write_store(docs, tokenizer_file("word_bpe_49k.json"), f"{folder}/store", f"{folder}/encoded")
    return token_store.read_store(spark, f"{folder}/store").select("doc_id", "start", "n_tokens", "ids_crc32")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that other documents hold too and report what is left of every document."""
    kept = line_dedup.drop_repeated_lines(_read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a content-addressed WARC archive and report what it reads back."""
    folder = work_folder(spark, "web_archive")
    warc_store.write_archive(_read(spark, data_dir, "pages"), folder)
    return warc_store.read_index(spark, folder)


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _with_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def learns_toxicity() -> Column:
    """The condition on doc_id under which a label may train the toxicity classifier."""
    return ~_held_out(5, 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained on four fifths of the labelled ids."""
    docs, held_out = _read(spark, data_dir, "documents"), _held_out(5, 0)
    model = toxicity.train(docs, _read(spark, data_dir, "labels"), learns_toxicity())
    return _with_prediction(toxicity.score(docs, model), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a line model trained on two thirds of the labelled ids."""
    docs, held_out = _read(spark, data_dir, "documents"), _held_out(3, 1)
    model = line_quality.train(docs, _read(spark, data_dir, "labels"), ~held_out)
    return _with_prediction(line_quality.score(docs, model), held_out)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repetition in every document and say which ones to keep."""
    return repetition.apply_rules(_read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of the benchmark in all documents."""
    found = decontamination.find_benchmark_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles agree to 85 percent or more."""
    groups = near_duplicate_groups(_read(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 80 percent or more, with no link missed."""
    return similar_documents(_read(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte string that occurs earlier and report what is left of each document."""
    kept = remove_repeated_bytes(_read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all vectors to one byte per part and report each one's code and error."""
    vectors = _read(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit(vectors)
    codes = vector_codes.with_label_error(vector_codes.compress(vectors, codebooks))
    digest = F.lit(codebooks.digest if codebooks else "")
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against one digest of the whole table, with every seventh one altered for a trial.

    The trial adds 1 to n_chars where 7 divides the checksum of the id, so
    verification must fail for exactly those documents (but for nulls).
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    found = merkle.row_digest([altered if c == "n_chars" else F.col(c) for c in columns])
    docs = _read(spark, data_dir, "documents").select(*columns, found.alias("found"))
    proved = merkle.manifest(docs, columns, "lang", "doc_id", carry=["found"])
    proved = proved.withColumn("folded_root", merkle.fold(F.col("found"), F.col("path")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )

"""Turns raw documents into token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the stage before it kept. Its result is
written to the shared work folder and read again, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm import decontamination, line_dedup, near_duplicates, sentencepiece_codec, toxicity
from supplyscope.llm.jobs import learns_toxicity, tokenizer_file
from supplyscope.llm.rows import restored, share_package
from supplyscope.session import materialize


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds likelier harmless than toxic.

    Null and empty texts stay unless most labelled texts are toxic; repeated rows fare alike.
    """
    share_package(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    score = "toxicity"
    while score in (c.lower() for c in docs.columns):
        score += "_"
    scored = toxicity.score(docs, toxicity.train(docs, labels, learns_toxicity()), score)
    return scored.where(F.col(score) < 0.5).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the lines that a document with a smaller id holds too, and n_chars to match.

    Null texts become empty; repeated rows are one document and keep the same lines.
    """
    share_package(spark)
    kept = restored(line_dedup.drop_repeated_lines(docs, carry=True), docs.columns, "kept_text")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent or more.

    Documents without words form no groups and stay; of repeated rows one stays.
    """
    share_package(spark)
    return near_duplicates.keep_one_of_each_group(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item; those without words stay."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark, carry=True)
    return restored(found.where("not contaminated"), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text; an empty text has none."""
    share_package(spark)
    return sentencepiece_codec.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs

"""Prepare a corpus for training a language model, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import jobs
from riskloom.llm.decontaminate import find_benchmark_items
from riskloom.llm.line_quality import score_quality
from riskloom.llm.piece_tokenizer import encode_texts
from riskloom.llm.repeated_spans import drop_repeated_spans
from riskloom.llm.shingle_join import link_documents
from riskloom.session import run_dir
from riskloom.sources.tables import read_table

GOOD = 0.7


def keep_good_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines the quality model finds good."""
    scored = score_quality(docs, jobs.quality_model(spark, sf_dir))
    return docs.join(scored.filter(F.col("score") >= GOOD).select("doc_id"), "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the first, of each group of near copies: five words, 80% in common."""
    first = link_documents(docs).filter("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the byte strings that earlier ones hold; n_chars follows the text.
    A letter that loses some of its bytes goes whole, with any replacement marks of that text, and
    documents left without text go too."""
    cut = drop_repeated_spans(docs, carry=[c for c in docs.columns if c != "text"])
    kept = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(kept), kept).otherwise(
        F.translate(F.make_valid_utf8(kept), "\ufffd", ""))
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return (cut.select("carried", whole.alias("new_text")).filter(F.trim("new_text") != "")
            .select(*((new[c] if c in new else F.col("carried")[c]).alias(c) for c in docs.columns)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, ready for training."""
    return encode_texts(docs, remember=False).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_lines),
    ("near copies", keep_one_of_each_group),
    ("repeated spans", cut_repeated_spans),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The corpus operators applied to the tables of a corpus folder.

Every job is a function (spark, folder of tables) -> DataFrame and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontaminate import find_benchmark_items
from riskloom.llm.embedding_dedup import link_vectors
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.line_quality import score_quality, train_quality
from riskloom.llm.piece_tokenizer import encode_texts
from riskloom.llm.repeated_spans import drop_repeated_spans
from riskloom.llm.secret_spans import find_secrets, train_secrets
from riskloom.llm.sharding import assign_shards
from riskloom.llm.shingle_join import link_documents
from riskloom.llm.toxicity import score_toxicity, train_toxicity
from riskloom.llm.url_rules import judge_urls, rule_table
from riskloom.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(128)]

# Host, path and verdict; a rule holds for the host and all its subdomains.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector of ``embeddings`` with its links and component among vectors of its label."""
    return link_vectors(read_table(spark, root, "embeddings"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, stable when shards are added or removed."""
    return assign_shards(read_table(spark, root, "documents"), "doc_id", SHARDS)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already holds."""
    return drop_repeated_lines(read_table(spark, root, "documents"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url judged by the site rules."""
    return judge_urls(read_table(spark, root, "pages"), rule_table(spark, URL_RULES))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the decoded text."""
    encoded = encode_texts(read_table(spark, root, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the byte strings that earlier documents hold."""
    cut = drop_repeated_spans(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of texts that share 85% of their runs of four words."""
    return link_documents(read_table(spark, root, "documents"), words=4, least=(85, 100))


def fold(key: str, folds: int):
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four folds in five."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train_toxicity(docs, labels.filter(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits")


def quality_model(spark: SparkSession, root: str):
    """The line model, learned from the labels of three folds in four."""
    labels = read_table(spark, root, "labels").filter(fold("doc_id", 4) != 2)
    return train_quality(read_table(spark, root, "documents"), labels)


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality by its lines."""
    return score_quality(read_table(spark, root, "documents"), quality_model(spark, root)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "good_share")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark items that it holds."""
    return find_benchmark_items(read_table(spark, root, "documents"),
                                read_table(spark, root, "benchmark"))


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each known kind every document holds, and where all its secrets stand."""
    docs = read_table(spark, root, "documents")
    spans = F.col("spans")

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(array):
        return F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = listed(F.filter(spans, lambda s: s["kind"] != "learned"))
    return find_secrets(docs, train_secrets(docs)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(known.cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))

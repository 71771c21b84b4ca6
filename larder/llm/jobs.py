"""Registered jobs: each applies one operator to the whole tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (collocations, decontaminate, licenses, near_duplicates, packing, quality_grades, quality_rules, repeats,
                        token_counts, toxicity)

RANK_FILE = "byte_bpe_50k.tiktoken"
END_TOKEN = 2


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in packed sequences of 1,024 tokens."""
    documents = _table(spark, source_dir, "documents")
    pieces = packing.cut_pieces(documents, _rank_file(), END_TOKEN)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"),
                        packing.packing_tasks(documents))


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under a unigram tokenizer."""
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), token_counts.read_pieces(_rank_file()))


def deduplicate_near(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4)


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defect counts and verdict of every document."""
    documents = _table(spark, source_dir, "documents")
    model = quality_rules.fit(documents, _table(spark, source_dir, "labels"))
    return quality_rules.apply_rules(documents, model)


def find_benchmark_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark items, and which items they are."""
    found = decontaminate.find_benchmark(_table(spark, source_dir, "documents"),
                                         decontaminate.benchmark_windows(_table(spark, source_dir, "benchmark")))
    hit = F.aggregate("hits", F.lit(0), lambda n, run: n + run["end"] - run["start"]).cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere."""
    cut = repeats.cut_repeats(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a held-out quarter."""
    documents = _table(spark, source_dir, "documents")
    held_out = lambda df: F.coalesce(F.crc32(df["doc_id"].cast("string")) % 4 == 2, F.lit(False))
    labels = _table(spark, source_dir, "labels")
    scored = toxicity.score_toxicity(documents, toxicity.fit(documents, labels.where(~held_out(labels))))
    return scored.select("doc_id", held_out(scored).alias("held_out"), "score",
                         F.col("toxic").cast("int").alias("predicted"))


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and licence texts in every document."""
    found = licenses.scan_licenses(_table(spark, source_dir, "documents"))
    named, quoted = F.col("phrases.label"), F.col("spans.label")
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"), score.alias("score"))


def mine_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 most coherent phrases of every language."""
    return collocations.collocations(_table(spark, source_dir, "documents"))


def grade_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to select."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    return quality_grades.grade_quality(documents,
                                        quality_grades.fit(documents, labels, quality_grades.label_grade(labels)))

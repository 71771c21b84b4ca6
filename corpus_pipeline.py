"""From raw documents to packed training sequences.

Every stage takes what the one before it kept, and its decisions take effect.
``run`` writes each stage's rows to the cluster's shared folder, so that a lost
executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontaminate, near_duplicates, packing, quality_grades, repeats
from larder.llm.jobs import END_TOKEN, RANK_FILE
from larder.llm.tables import Steps


def _numbered(docs: DataFrame) -> DataFrame:
    """The same columns under names that no operator uses, so that extra columns clash with none."""
    return docs.toDF(*[f"column {i}" for i in range(len(docs.columns))])


def _column(docs: DataFrame, name: str) -> str:
    return f"column {docs.columns.index(name)}"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably better than the lowest quality grade.

    Null and empty texts are graded as texts without words, and repeated rows each.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_grades.fit(docs, labels, quality_grades.label_grade(labels))
    rows = _numbered(docs)
    graded = quality_grades.grade_quality(rows, model, keep=rows.columns, text=_column(docs, "text"))
    return graded.where("selected").select(rows.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of each repeated row.

    Texts without words, null included, are copies of nothing.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of over 50 words that stand elsewhere too; those with nothing left go.

    A null text becomes an empty one. Repeated rows are repeats of each other.
    """
    rows, text = _numbered(docs), _column(docs, "text")
    cut = repeats.cut_repeats(rows, doc_id=_column(docs, "doc_id"), text=text, characters=True, window=repeats.OVER_50_WORDS,
                              keep=[c for c in rows.columns if c != text])
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return (cut.where("n_removed = 0 OR trim(kept) != ''")
            .select(*[new[c].alias(c) if c in new else F.col(f"`{k}`").alias(c) for c, k in zip(docs.columns, rows.columns)]))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; every row is judged by its own text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.drop_contaminated(docs, decontaminate.benchmark_windows(benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, each with its sequence and place there.

    Documents are packed where they lie, so their tokens never move. A null text is
    an end token alone; repeated rows are packed each.
    """
    return packing.cut_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), END_TOKEN, pack_too=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed pieces of the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    steps = Steps(docs, "corpus")
    for _, stage in STAGES:
        docs = steps.keep(stage(spark, docs, sf_dir))
    return docs

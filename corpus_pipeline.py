"""From raw documents to sampled training segmentations, in five written stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it kept.  All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygate.llm.decontaminate import find_benchmark, remove_spans
from staygate.llm.language_id import UNKNOWN, learn_languages, predict_language
from staygate.llm.line_dedup import drop_common_lines
from staygate.llm.queries import model_path
from staygate.llm.sampled_pieces import sample_pieces
from staygate.llm.simhash import near_duplicates
from staygate.session import new_work_dir
from staygate.sources.tables import read_table


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letters, which are in no language; nothing else is rejected.

    If no document has a language label, no language can be told and all documents are kept.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = predict_language(rows, model)
    return found.filter(F.col("lang_pred") != UNKNOWN).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep a long line that many documents share in one of them only."""
    return _recounted(drop_common_lines(docs), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id."""
    copies = near_duplicates(docs).filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; other documents stay as they are."""
    found = find_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    return _recounted(remove_spans(found), docs.columns)


def sample_training_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add two different segmentations of every text."""
    return sample_pieces(docs, model_path(), k=2).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("sentencepiece_sampling", sample_training_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

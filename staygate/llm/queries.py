"""The corpus operators applied to the whole tables of a folder, with their production parameters.

Each query takes ``(spark, tables_dir)`` and derives compact columns (counts, digests) from its
operator's full output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygate.llm.decontaminate import find_benchmark
from staygate.llm.exact_top_k import highest_scores
from staygate.llm.language_id import held_out, learn_languages, predict_language
from staygate.llm.line_dedup import drop_common_lines
from staygate.llm.line_quality import learn_quality, score_quality
from staygate.llm.main_text import extract_main_text
from staygate.llm.permutation_index import nearest
from staygate.llm.ranked_search import rank_documents
from staygate.llm.sampled_pieces import sample_pieces
from staygate.llm.simhash import near_duplicates
from staygate.llm.token_counts import count_tokens
from staygate.llm.warc_zip import mark_revisits, read_archives, write_archives
from staygate.session import new_work_dir
from staygate.sources.tables import read_table

CONTEXT_TOKENS = 4096
GOOD_QUALITY = 0.3
ARCHIVE_DATE = "2025-01-01T00:00:00Z"


def model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, and whether it is longer than a model's context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, model_path()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then list the records as read back from the archives."""
    records = mark_revisits(read_table(spark, tables_dir, "pages"))
    manifest = write_archives(records, new_work_dir(spark, "page-archives"), ARCHIVE_DATE)
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that belong to a benchmark passage, and the items concerned."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many common lines each document loses, and a digest of the text that stays."""
    kept = drop_common_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.filter(~held_out()))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each page, without the site around it."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("long").alias("n_chars"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from the labels of documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    field = learn_quality(docs.filter(~held_out()).join(labels, "doc_id"))
    return score_quality(docs, field).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two different sampled segmentations of each document, best first, for subword regularisation."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sampled = sample_pieces(docs, model_path(), k=2)
    lossless = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "\u2581", " ")
    return (sampled.select("doc_id", lossless.alias("lossless"), F.posexplode("segmentations"))
            .select("doc_id", (F.col("pos") + 1).alias("sample"), F.size("col.pieces").alias("n_pieces"),
                    "col.pieces", "col.log_prob", "col.log_inclusion", "lossless"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return rank_documents(docs, read_table(spark, tables_dir, "benchmark"), k=10)


def vector_top_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, in whole numbers."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return highest_scores(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


# --- result statements (DuckDB SQL) ----------------------------------------------------------

BENCHMARK_SEARCH_SQL = r"""
WITH d AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
b AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
p AS (SELECT doc_id, term, count(*) AS tf FROM d GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM d GROUP BY 1),
c AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
w AS (SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight FROM p, c GROUP BY term, docs),
s AS (SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words))))::BIGINT AS score
      FROM b JOIN w USING (term) JOIN p USING (term) JOIN lengths USING (doc_id), c GROUP BY 1, 2)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM s WHERE score > 0 QUALIFY rank <= 10"""

VECTOR_TOP_SCORES_SQL = """
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
           WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)
SELECT q.vec_id AS query_id, row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.vector, v.vector) DESC, v.vec_id) AS rank,
       v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
FROM v AS q JOIN v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0 QUALIFY rank <= 10"""

"""Jobs over a folder of corpus tables, each a function of (spark, data_dir) that returns a DataFrame.

The tables are ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark``.
Tokenizer files are read from the folder in TOKENIZER_DIR.  Where a model is
learned, a fifth of the documents, chosen by a checksum of their id, is held out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from waterline.llm import (alignment, decontamination, html_text, huffman, jaccard_join, language, line_dedup, neighbours,
                           packing, sharding, spelling, toxicity, warc)
from waterline.session import fresh_folder

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model learned on the labelled ones that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from profiles of those that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    return language.predict_languages(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token file and report per document what reading it back gives."""
    path = fresh_folder(spark, "token-file")
    huffman.write_token_file(_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return huffman.token_file_digest(spark, path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least 0.85 of their 4-word shingles."""
    return jaccard_join.jaccard_classes(_table(spark, data_dir, "documents"), words=4, percent=85)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens in as few sequences of 2048 as can be found."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), 2048)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among equal shards."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), [1.0] * SHARDS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, exact or slightly edited."""
    return decontamination.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the lines that repeat earlier ones taken out."""
    return line_dedup.without_repeated_lines(_table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, some with a letter left out, and the more frequent word each is a variant of."""
    words = spelling.word_counts(_table(spark, data_dir, "documents"), drop_one_in=97)
    return spelling.group_variants(words.where("char_length(word) >= 5 and n >= 3"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    return alignment.align_tokens(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                  tokenizer_path("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to archives and report per page what reading them back gives."""
    path = fresh_folder(spark, "archive")
    warc.write_warc(_table(spark, data_dir, "pages"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).cast("long")

    return warc.read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))

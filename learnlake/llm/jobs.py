"""Corpus jobs over stored tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm.boilerplate import remove_widespread_lines
from learnlake.llm.common import read_table
from learnlake.llm.language import predict_language, train_language_model
from learnlake.llm.line_labels import judge_documents, train_line_field
from learnlake.llm.mixing import mix_sources
from learnlake.llm.packing import pack_pieces
from learnlake.llm.quality import score_quality, train_quality_model
from learnlake.llm.ranked_search import rank_documents
from learnlake.llm.shingle_join import shingle_groups
from learnlake.llm.simhash import near_duplicates
from learnlake.llm.tokens import token_pieces
from learnlake.llm.wrappers import extract_main_text


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_column: Column, folds: int) -> Column:
    """Number of the fold that a document's id falls into."""
    return F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(folds))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_main_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train_language_model(docs.where(~held_out))
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word figures of every document and whether its lines are mostly content."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    field = train_line_field(docs, read_table(spark, root, "labels").select("doc_id", "quality"))
    return judge_documents(docs, field).drop("text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = token_pieces(read_table(spark, root, "documents"), tokenizer_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digests)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_widespread_lines(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    good = read_table(spark, root, "labels").where("quality = 1").where(~held_out).select("doc_id")
    model = train_quality_model(docs.where(~held_out), good)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    mix = mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of documents that share four fifths of their five-word shingles, for every document."""
    return shingle_groups(read_table(spark, root, "documents"), shingle_words=5, percent=80)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), top=10)

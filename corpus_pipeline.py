"""From crawled documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, root), with ``docs``
the rows that the step before kept and ``root`` the folder of the stored tables;
all but the last return the columns of ``documents``. ``run`` chains them and
stores what each step returns in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm.boilerplate import remove_widespread_lines
from learnlake.llm.common import read_table
from learnlake.llm.jobs import tokenizer_file
from learnlake.llm.mixing import repeat_documents
from learnlake.llm.packing import pack_pieces
from learnlake.llm.quality import QualityModel, quality_score, score_quality, train_quality_model
from learnlake.llm.simhash import keep_one_per_group
from learnlake.llm.tokens import token_pieces
from learnlake.session import scratch_path


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> QualityModel | None:
    """The quality classifier, learnt from the documents that the labels call good."""
    return train_quality_model(docs, read_table(spark, root, "labels").where("quality = 1").select("doc_id"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return score_quality(docs, quality_model(spark, docs, root)).where("predicted = 1").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that many sources share."""
    return remove_widespread_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights; better texts are likelier.

    The classifier learns from all stored documents again, as those that it let pass hardly differ.
    """
    model = quality_model(spark, read_table(spark, root, "documents"), root)
    return repeat_documents(docs, quality=quality_score(model, F.col("text")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents' token ids into pieces and pack these into sequences."""
    return pack_pieces(token_pieces(docs, tokenizer_file()))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

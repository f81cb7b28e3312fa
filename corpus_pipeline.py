"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, and all but the last
return documents again. Between stages the documents lie in Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstats.llm import quality
from turnstats.llm.exact_dedup import exact_duplicates
from turnstats.llm.jobs import read_table
from turnstats.llm.mixing import mix_documents, repeat_documents
from turnstats.llm.packing import pack_sequences
from turnstats.llm.simhash import near_duplicates
from turnstats.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_rejected(docs, quality.train_quality(docs, read_table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return _keep(docs, exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly the same fingerprint."""
    return _keep(docs, near_duplicates(docs).filter("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources by weight takes them."""
    return repeat_documents(docs, mix_documents(docs)[0])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece of every document, and their place in the training sequences."""
    return pack_sequences(docs)


def _keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents with a chosen id, once each."""
    ids = chosen.select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(ids, docs["doc_id"] == F.col("_kept"), "left_semi")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`, each written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

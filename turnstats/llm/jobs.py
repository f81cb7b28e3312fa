"""Corpus jobs: each applies one operator to a whole table in `data_dir`."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstats.llm import chat, html_text, quality, simhash, token_counts, toxicity
from turnstats.llm.embedding_dedup import link_vectors
from turnstats.llm.exact_dedup import exact_duplicates
from turnstats.llm.mixing import mix_documents
from turnstats.llm.packing import pack_sequences
from turnstats.llm.repeated_text import remove_repeats
from turnstats.llm.turn_repair import repair_conversations
from turnstats.llm.vector_codes import compress_vectors
from turnstats.session import apply_job_conf, table_path, written_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus, with the job settings applied."""
    apply_job_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mix_documents(read_table(spark, data_dir, "documents"))[0]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; every third one is held out from training."""
    docs, out = read_table(spark, data_dir, "documents"), held_out(3, 1)
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels").filter(~out))
    return quality.score_quality(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embedding vectors with equal labels."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences, with a checksum of the tokens."""
    return pack_sequences(read_table(spark, data_dir, "documents"), with_ids=False)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the same text, and which of them stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same fingerprint."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; every fourth one is held out from training."""
    docs, out = read_table(spark, data_dir, "documents"), held_out(4, 2)
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels").filter(~out))
    return scored.select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold, read back from them."""
    return chat.read_back(chat.format_conversations(conversations))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding vector as a short code, with its error, that of its label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    codes = written_table(codes, "vector-codes")
    labels = written_table(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = sha256(",".join(books.texts()).encode()).hexdigest()
    return codes.join(labels, codes["label"].eqNullSafe(labels["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def repaired_digests(turns: DataFrame) -> DataFrame:
    """`conv_id` and `repaired_sha256`: a digest of each conversation's `role:text` lines, taken as the rows lie."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ids, digests = None, [], []
        for batch in batches:
            for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if last:
                        digests.append(last.hexdigest())
                    ids.append(conv)
                    last = sha256()
                last.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if digests:
                done = len(digests)
                yield pa.RecordBatch.from_arrays([pa.array(ids[:done], batch["conv_id"].type), pa.array(digests)], ["conv_id", "repaired_sha256"])
                ids, digests = ids[done:], []
        if last:
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["conv_id"].type), pa.array([last.hexdigest()])], ["conv_id", "repaired_sha256"])

    return turns.select("conv_id", "position", "role", "text").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def conversation_repairs(conversations: DataFrame, known: DataFrame) -> DataFrame:
    """Audit and digest of every repaired conversation.

    `known`: ids of all conversations; those without a row count as empty.
    """
    audits, turns = repair_conversations(conversations)
    ids = known.select(F.col("conv_id").alias("id")).distinct()
    digests = repaired_digests(turns).withColumnRenamed("conv_id", "of")
    whole = ids.join(audits, ids["id"].eqNullSafe(audits["conv_id"]), "left").drop("conv_id")
    whole = whole.join(digests, whole["id"].eqNullSafe(digests["of"]), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return whole.select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"),
    )


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of the rest."""
    done = remove_repeats(read_table(spark, data_dir, "documents"))
    return done.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

"""The jobs on documents, embeddings and conversations over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from postlens.llm.exact_dedup import find_copies
from postlens.llm.language_id import identify
from postlens.llm.language_id import train as train_languages
from postlens.llm.mixing import mix
from postlens.llm.ngram_join import join_similar
from postlens.llm.phrases import find_collocations
from postlens.llm.scratch import written
from postlens.llm.suffix_dedup import remove_repeated_strings
from postlens.llm.toxicity import score_toxicity
from postlens.llm.toxicity import train as train_toxicity
from postlens.llm.vector_codes import codebook_digest, compress_vectors
from postlens.llm.vector_dedup import link_vectors
from postlens.llm.vector_search import nearest_vectors
from postlens.llm.window_dedup import remove_repeated_windows


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_windows_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 13-word windows that an earlier one has."""
    out = remove_repeated_windows(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _held_out() -> F.Column:
    """One row in five, by doc_id, from which no classifier learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def languages_identified(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    out = identify(docs, train_languages(docs.where(~_held_out())))
    return out.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")


def documents_encoded(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = read_ranks(ranks_path)
    out = decode_tokens(encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def sources_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix(_table(spark, folder, "documents"))


def similar_documents_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word runs."""
    return join_similar(_table(spark, folder, "documents"), words=4, similarity=85)


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier one has."""
    out = remove_repeated_strings(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scored(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    out = score_toxicity(docs, train_toxicity(docs.where(~_held_out()), labels))
    return out.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_vectors_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return link_vectors(_table(spark, folder, "embeddings"))


def nearest_vectors_found(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products with all others for each fiftieth embedding."""
    embeddings = _table(spark, folder, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 50 = 0"))


def copies_found(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of one with a larger doc_id."""
    out = find_copies(_table(spark, folder, "documents"))
    return out.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def vectors_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for each embedding, with its error and that of all with its label."""
    codes, books = compress_vectors(_table(spark, folder, "embeddings"))
    # Written before the join, so that Spark can divide a label with very many rows.
    by_label = written(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "vector_codes").withColumnRenamed("label", "other")
    rows = codes.join(by_label, F.col("label").eqNullSafe(F.col("other")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def collocations_found(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most strongly."""
    return find_collocations(_table(spark, folder, "documents"))

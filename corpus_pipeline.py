"""From raw documents to the token ids of a training mix.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept. Its
result is written and read again before the next. All but the last return the columns of
``documents``. Rows without a doc_id go in the first stage, as nothing can refer to them.
There too, if several texts share a doc_id, one keeps it and each other gets a new one
above all given, so that none takes another's place in later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import language_id
from postlens.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from postlens.llm.mixing import mix, mixed_texts
from postlens.llm.ngram_join import join_similar
from postlens.llm.scratch import written
from postlens.llm.suffix_dedup import remove_repeated_strings
from postlens.operators.ranking import rank_all


#: Documents that a Python worker gets at once. By default they are 10,000, which long texts make a heavy load.
DOCUMENTS_AT_ONCE = 1000


def _small_batches(spark: SparkSession) -> None:
    """Keep what workers hold small, from here on in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_AT_ONCE)


def _new_ids(docs: DataFrame) -> DataFrame:
    """New ids for texts whose doc_id another text keeps: doc_id, key (a hash of the text), new_id."""
    texts = written(docs.select("doc_id", F.xxhash64("text").alias("key")).distinct(), "corpus_pipeline")
    keepers = texts.groupBy("doc_id").agg(F.min("key").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    others = texts.join(keepers, "doc_id").where("key <> keeper").select("doc_id", "key")
    ranked = rank_all(others, [], [F.col("doc_id"), F.col("key")])
    last = texts.agg(F.max("doc_id").alias("last"))
    # Written, so that Spark knows how small it is and leaves the texts where they are.
    return written(ranked.crossJoin(F.broadcast(last)).select("doc_id", "key", (F.col("last") + F.col("rank")).alias("new_id")), "corpus_pipeline")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language go on; those without any letter go. A missing lang is filled in.

    If no document has a lang, there is no language to learn: all with a letter go on, without
    one. Further columns of any name stay as they are.
    """
    _small_batches(spark)
    model = language_id.train(docs)
    lettered = docs.where(F.col("doc_id").isNotNull() & language_id.has_letters(F.col("text")))
    # The given columns stay in one, so that none can clash with those added here.
    rows = lettered.select(F.struct("*").alias("row"))
    rows = rows.withColumn("found", F.nullif(language_id.language_of(docs, F.col("row.text"), model), F.lit(language_id.UNKNOWN)))
    if model.languages:
        rows = rows.where("found is not null")
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("key"))
    rows = rows.join(_new_ids(lettered), same, "left")
    new = {"doc_id": F.coalesce("new_id", "row.doc_id"), "lang": F.coalesce("row.lang", "found")}
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest doc_id stays, and one row of it."""
    groups = join_similar(docs)
    firsts = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return firsts.dropDuplicates(["doc_id"]).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 50 bytes or more stay only in the first document that has them. Cut characters go."""
    left = remove_repeated_strings(docs).dropDuplicates(["doc_id"])
    whole = F.regexp_replace(F.expr("make_valid_utf8(cast(kept as string))"), "�", "")
    left = left.select("doc_id", F.when(F.size("spans") > 0, whole).otherwise(F.col("kept").cast("string")).alias("text"))
    rows = docs.drop("text").join(left, "doc_id")
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, at most one in a shard in part."""
    return mixed_texts(docs, mix(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text and the bytes they stand for: doc_id, n_tokens, ids, decoded."""
    _small_batches(spark)
    ranks = read_ranks()
    # Written in between, as workers for both at once would need twice the memory.
    return decode_tokens(written(encode_texts(docs, ranks), "corpus_pipeline"), ranks)


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", drop_similar_documents),
    ("suffix-array dedup", remove_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs

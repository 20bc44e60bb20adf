"""Hashed TF-IDF features, label and feature indexing, and the split.

Long form first: ``bucket_counts`` turns a row's filtered words into an array
of ``(bucket, tf)`` pairs inside the row (hash every word, sort the bucket
numbers, run-length encode), so term frequencies need no shuffle and no row
identity. Document frequencies are one aggregate keyed by bucket, and the IDF
table has exactly ``width`` rows; ``width`` is clamped to at most 2^18, which
is what makes broadcasting that table safe at any data size.

For MLlib, ``vector_featurizer`` builds the same numbers as sparse vectors
from stock stages: the bucket numbers, written as strings, go through a
``CountVectorizerModel`` whose vocabulary is ``'0' ... 'width-1'``, then an
``IDF`` fitted on the same rows (MLlib's IDF is ``ln((N+1)/(df+1))`` too).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.hashing import split_side, word_bucket
from postlens.operators.clean import explode_words
from postlens.session import new_output_dir, remove_own_folder

MAX_WIDTH = 1 << 18
MAX_CATEGORIES = 31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_lists(labeled: DataFrame, words_col: str = "filtered_words") -> DataFrame:
    """One-row DataFrame: ``n_lists``, the exact number of distinct word lists (order and repeats matter)."""
    return labeled.agg(F.countDistinct(words_col).alias("n_lists"))


def clamp_width(n_lists: int) -> int:
    return int(min(max(int(n_lists), 1), MAX_WIDTH))


def feature_width(labeled: DataFrame, words_col: str = "filtered_words") -> DataFrame:
    """``n_lists`` and the hash width it gives, clamped to [1, 2^18]."""
    return distinct_lists(labeled, words_col).select(
        "n_lists", F.least(F.greatest(F.col("n_lists"), F.lit(1)), F.lit(MAX_WIDTH)).cast("int").alias("width")
    )


def compute_width(labeled: DataFrame, words_col: str = "filtered_words") -> int:
    """The default hash width as a Python int (one small job)."""
    return clamp_width(distinct_lists(labeled, words_col).first()["n_lists"])


def with_bucket_counts(df: DataFrame, width: int, words_col: str = "filtered_words", out_col: str = "bucket_tf") -> DataFrame:
    """Append ``out_col``: array of ``struct(bucket int, tf double)``, one per bucket the row's words
    fall in, ordered by bucket.

    The sorted bucket numbers and the run starts are separate projected
    columns, so each is computed once per row and every later step indexes
    into it in constant time: the whole encoding is one sort plus linear work.
    """
    staged = df.withColumn("_b", F.array_sort(F.transform(F.col(words_col), lambda w: word_bucket(w, width))))
    staged = staged.withColumn("_n", F.size("_b"))
    staged = staged.withColumn(
        "_st",
        F.filter(
            F.sequence(F.lit(1), F.greatest(F.col("_n"), F.lit(1))),
            lambda i: F.when(i == 1, F.lit(True)).otherwise(
                F.element_at("_b", i) != F.element_at("_b", F.greatest(i - 1, F.lit(1)))
            ),
        ),
    )
    runs = F.transform(
        "_st",
        lambda p, j: F.struct(
            F.element_at("_b", p).alias("bucket"),
            (F.coalesce(F.try_element_at(F.col("_st"), j + 2), F.col("_n") + 1) - p).cast("double").alias("tf"),
        ),
    )
    empty = F.array().cast("array<struct<bucket:int,tf:double>>")
    return staged.withColumn(out_col, F.when(F.col("_n") == 0, empty).otherwise(runs)).drop("_b", "_n", "_st")


def hashing_tf(labeled: DataFrame, width: int, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Long form: one row per post row and bucket holding at least one of its words."""
    # inline_outer infers no size filter, which Spark would otherwise push below
    # the projections and so evaluate the whole cleaning a second time.
    return (
        with_bucket_counts(labeled, width)
        .select(*keep, F.inline_outer("bucket_tf"))
        .where(F.col("bucket").isNotNull())
    )


def idf_fit(labeled: DataFrame, width: int) -> DataFrame:
    """``bucket, df, idf`` for every bucket 0..width-1; N counts every row, empty ones too."""
    spark = labeled.sparkSession
    df_counts = (
        labeled.select(
            F.explode_outer(F.array_distinct(F.transform("filtered_words", lambda w: word_bucket(w, width)))).alias("bucket")
        )
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    n_rows = labeled.agg(F.count(F.lit(1)).alias("_n"))
    buckets = spark.range(width).select(F.col("id").cast("int").alias("bucket"))
    return (
        buckets.join(df_counts, "bucket", "left")
        .crossJoin(F.broadcast(n_rows))
        .select(
            "bucket",
            F.coalesce(F.col("df"), F.lit(0)).cast("bigint").alias("df"),
            F.log((F.col("_n") + 1) / (F.coalesce(F.col("df"), F.lit(0)) + 1)).alias("idf"),
        )
    )


def tf_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """Long-form weights ``tf * idf``; the IDF table has ``width`` rows, at most 2^18, so it is broadcast."""
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").withColumn(
        "weight", F.col("tf") * F.col("idf")
    )


def hash_collisions(labeled: DataFrame, width: int) -> DataFrame:
    """Buckets holding two or more distinct words, with those words in code-point order."""
    words = explode_words(labeled).distinct()
    return (
        words.withColumn("bucket", word_bucket("word", width))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_words"), F.array_sort(F.collect_list("word")).alias("words"))
        .where(F.col("n_words") >= 2)
    )


def label_index(labeled: DataFrame) -> DataFrame:
    """Label text, its row count, and its index by descending count (ties: '0' first)."""
    counts = labeled.groupBy(F.col("label").cast("string").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc("label"))
    # At most two rows (one per class), so the unpartitioned window is trivial.
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("double"))


def vector_index(weights: DataFrame, idf: DataFrame, n_rows: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Categorical buckets and each value's category number.

    A bucket's values are its weights over all rows, 0.0 included when some
    row lacks the bucket (``df < N``, so also every unused bucket). A bucket
    with at most ``max_categories`` values is categorical; 0.0 gets category 0
    and the other values 1, 2, ... in ascending order.
    """
    values = weights.select("bucket", F.col("weight").alias("value")).distinct()
    absent = (
        idf.crossJoin(F.broadcast(n_rows))
        .where(F.col("df") < F.col("_n"))
        .select("bucket", F.lit(0.0).alias("value"))
    )
    allv = values.unionByName(absent).distinct()
    sizes = allv.groupBy("bucket").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") <= max_categories)
    kept = allv.join(sizes, "bucket", "left_semi")
    order = Window.partitionBy("bucket").orderBy(F.when(F.col("value") == 0.0, 0).otherwise(1), "value")
    # Each window partition is one bucket holding at most max_categories values.
    return kept.select("bucket", "value", (F.row_number().over(order) - 1).cast("int").alias("category"))


def with_split(labeled: DataFrame, seed: int = 5, id_col: str = "post_id") -> DataFrame:
    return labeled.withColumn("side", split_side(id_col, seed))


# --- MLlib vectors -------------------------------------------------------------------------


def bucket_terms(words: Column | str, width: int) -> Column:
    """The bucket numbers of a row's words written as strings, one per word."""
    return F.transform(_col(words), lambda w: word_bucket(w, width).cast("string"))


def bucket_counter(spark, width: int, input_col: str = "bucket_terms", output_col: str = "raw_features") -> CountVectorizerModel:
    """A term counter whose vocabulary is ``'0' ... 'width-1'``, so term ``'i'`` counts into index ``i``.

    The vocabulary is generated by a one-row Spark job and written in the
    saved-model layout beside the metadata of a one-term counter, then the
    counter is loaded from there. Handing a Python list of ``width`` terms
    to ``from_vocabulary`` instead crosses the Python-JVM bridge once per
    term, which takes seconds at tens of thousands of buckets.
    """
    folder = new_output_dir(spark, "bucket_counter")
    CountVectorizerModel.from_vocabulary(["0"], inputCol=input_col, outputCol=output_col).write().save(f"{folder}/seed")
    spark.read.text(f"{folder}/seed/metadata").coalesce(1).write.text(f"{folder}/counter/metadata")
    vocabulary = F.transform(F.sequence(F.lit(0), F.lit(int(width) - 1)), lambda i: i.cast("string"))
    spark.range(1).select(vocabulary.alias("vocabulary")).write.parquet(f"{folder}/counter/data")
    counter = CountVectorizerModel.load(f"{folder}/counter")
    # The loaded counter holds its vocabulary; the folder was made above, in this call.
    remove_own_folder(spark, folder)
    return counter


def vector_featurizer(labeled: DataFrame, width: int, input_col: str = "bucket_terms") -> PipelineModel:
    """Fitted term-count and IDF stages that give ``features`` from ``bucket_terms``."""
    counter = bucket_counter(labeled.sparkSession, width, input_col)
    counted = counter.transform(labeled.withColumn(input_col, bucket_terms("filtered_words", width)))
    idf = IDF(inputCol="raw_features", outputCol="features").fit(counted)
    return PipelineModel(stages=[counter, idf])


def vectorize(featurizer: PipelineModel, posts: DataFrame, width: int) -> DataFrame:
    """Append ``features`` to cleaned posts with a fitted featurizer."""
    return featurizer.transform(posts.withColumn("bucket_terms", bucket_terms("filtered_words", width)))

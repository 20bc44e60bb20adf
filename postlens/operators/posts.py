"""Row-level quality reports over posts: repeats, conflicts, labels and keywords.

All of these are hash aggregates keyed on a column or a whole row. Their
partial aggregation collapses repeated keys inside each map task, so a key
that holds a third of all rows (one keyword, one copied text) reaches the
shuffle as one row per task, not as a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import labels
from postlens.functions.text import join_words

#: Parts into which the copies of one text are dealt in a join on texts.
SALTS = 16

POST_COLUMNS = ("post_id", "keyword", "location", "text", "target")


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per distinct row over all five columns; two nulls count as equal."""
    return posts.select(*POST_COLUMNS).distinct()


def repeated_post_ids(posts: DataFrame) -> DataFrame:
    """Ids delivered more than once: their rows, distinct versions and distinct labels (null included)."""
    versions = posts.groupBy(*POST_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = versions.groupBy("post_id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        (F.countDistinct("target") + F.max(F.col("target").isNull().cast("int"))).cast("bigint").alias("n_targets"),
    )
    return per_id.where(F.col("n_rows") > 1)


def conflicting_labels(labeled: DataFrame) -> DataFrame:
    """Cleaned texts (filtered words joined by spaces) that carry both labels."""
    groups = labeled.groupBy(join_words("filtered_words").alias("words")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("label") == 1).alias("n_label_1"),
        F.count_if(F.col("label") == 0).alias("n_label_0"),
    )
    return groups.where((F.col("n_label_1") > 0) & (F.col("n_label_0") > 0))


def keyword_class_balance(labeled: DataFrame) -> DataFrame:
    """Posts and incident share per keyword as delivered (case and spaces matter)."""
    return (
        labeled.groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("label") == 1).alias("n_label_1"))
        .withColumn("share_1", F.col("n_label_1") / F.col("n_posts"))
    )


def normalized_keyword(keyword: Column | str) -> Column:
    """A keyword with each ``%20`` as a space, without white space at its ends, in lower case."""
    c = F.col(keyword) if isinstance(keyword, str) else keyword
    return F.lower(F.regexp_replace(F.replace(c, F.lit("%20"), F.lit(" ")), r"^\s+|\s+\z", ""))


def label_validation(posts: DataFrame) -> DataFrame:
    """Every raw label value, how it reads, whether its rows are used, and its row count."""
    counted = posts.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    label = labels.read_label("target")
    return counted.select(
        "target", label.alias("label"), labels.is_class_label(label).alias("accepted"), "n"
    )


def quarantined_labels(posts: DataFrame) -> DataFrame:
    """The rows whose label is not 0 or 1, kept aside with the label as read."""
    return posts.withColumn("label", labels.read_label("target")).where(~labels.is_class_label("label"))


def labeled_text_overlap(labeled: DataFrame, unlabeled_clean: DataFrame) -> DataFrame:
    """Unlabeled ids whose cleaned text also occurs among labeled posts, with its labels there."""
    # Emptiness is tested on an aggregate: a filter on the words themselves would be pushed
    # below the scan's exchange, and every text would be cleaned twice.
    lab = (
        labeled.groupBy(join_words("filtered_words").alias("words"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n1"), F.max("tokens").alias("_tokens"))
        .where(F.col("_tokens") > 0)
    )
    # A text that many ids share is dealt over SALTS tasks, and the labeled side repeated for each.
    salt = F.pmod(F.xxhash64("post_id"), F.lit(SALTS)).cast("int")
    unl = unlabeled_clean.select("post_id", join_words("filtered_words").alias("words"), salt.alias("_salt")).distinct()
    lab = lab.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    # Each distinct text of an id matches a labeled row at most once, so summing
    # over the id's distinct texts counts every matching labeled row once.
    return (
        unl.join(lab, ["words", "_salt"])
        .groupBy("post_id")
        .agg(F.sum("n").cast("bigint").alias("n_labeled"), F.sum("n1").cast("bigint").alias("n_label_1"))
    )


# --- probes: texts to classify that travel with the corpus ---------------------------------

PROBE_ID = "user"


def texts_as_posts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Wrap supplied texts as posts flagged ``is_probe``.

    Each text becomes a post with id ``'user'``, keyword and location the
    literal string ``'null'`` and the dummy label ``'1'``, which is how a single
    form text enters the corpus. The flag, not the id, identifies probes later,
    so a real post with id ``user`` is never taken for one.
    """
    return texts.select(
        F.lit(PROBE_ID).alias("id"),
        F.lit("null").alias("keyword"),
        F.lit("null").alias("location"),
        F.col(text_col).alias("text"),
        F.lit("1").alias("target"),
        F.lit(True).alias("is_probe"),
    )


def append_probes(posts: DataFrame, probes: DataFrame) -> DataFrame:
    """Union of corpus posts (flagged not probes) and probes, matched by column name."""
    flagged = posts if "is_probe" in posts.columns else posts.withColumn("is_probe", F.lit(False))
    return flagged.unionByName(probes, allowMissingColumns=True)


def split_probes(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The corpus rows and the probe rows, by the ``is_probe`` flag."""
    flag = F.coalesce(F.col("is_probe"), F.lit(False))
    return posts.where(~flag), posts.where(flag)


def cast_column(df: DataFrame, name: str, type_name: str) -> DataFrame:
    """Replace a column with its cast; values that do not convert become null instead of failing."""
    return df.withColumn(name, F.col(name).try_cast(type_name))

"""Counting posts and words per class, and ranking words.

Inputs are cleaned posts (``clean_posts``) with an int ``label`` of 0 or 1
(``labeled_only``). Words are counted with one ``groupBy`` over both classes;
its partial aggregation combines counts inside each map task, so a word that
fills a third of all posts still leaves each task as a single row per class.
Per-class totals come from one global aggregate and are unpivoted, so a class
with no rows still reports 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.clean import duckdb_labeled_ctes, explode_words
from postlens.operators.ranking import rank_all, top_k

def rank_order() -> tuple:
    """Descending count, then ascending word (code-point order)."""
    return (F.desc("n"), F.asc("word"))


def _two_classes(df: DataFrame, values: dict[int, F.Column], value_col: str) -> DataFrame:
    """Unpivot one aggregate row into exactly two rows, target 0 and 1."""
    row = df.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(f"c{k}") for k, v in values.items()])
    stack = "stack(2, 0, c0, 1, c1) as (target, {})".format(value_col)
    return row.selectExpr(stack).select(F.col("target").cast("int"), F.col(value_col).cast("bigint"))


def flatten_tokens(labeled: DataFrame, id_col: str = "post_id") -> DataFrame:
    """One row per word occurrence: post id, class, 0-based position and word."""
    return (
        labeled.select(
            F.col(id_col), F.col("label").alias("target"), F.posexplode_outer("filtered_words").alias("pos", "word")
        )
        .where(F.col("word").isNotNull())
        .select(id_col, "target", F.col("pos").cast("int"), "word")
    )


def class_counts(labeled: DataFrame) -> DataFrame:
    """Posts per class, repeats included; 0 for an empty class."""
    return _two_classes(
        labeled, {0: F.count_if(F.col("label") == 0), 1: F.count_if(F.col("label") == 1)}, "n"
    )


def token_total_by_class(labeled: DataFrame) -> DataFrame:
    """Sum of ``tokens`` per class; 0 for a class with no posts or no words."""
    return _two_classes(
        labeled,
        {c: F.sum(F.when(F.col("label") == c, F.col("tokens"))) for c in (0, 1)},
        "n_tokens",
    )


def word_counts_by_class(labeled: DataFrame) -> DataFrame:
    """Occurrences of each word in each class (a word twice in a post counts twice)."""
    return (
        explode_words(labeled, F.col("label").alias("target"))
        .groupBy("target", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def vocabulary_size_by_class(labeled: DataFrame) -> DataFrame:
    """Distinct words per class; 0 for a class with none."""
    counts = word_counts_by_class(labeled)
    return _two_classes(
        counts, {c: F.count_if(F.col("target") == c) for c in (0, 1)}, "n_words"
    )


def word_class_association(labeled: DataFrame) -> DataFrame:
    """Chi-square of each word's presence against the class, and the class in which it is more frequent.

    A post counts once however often it holds the word. ``chi_square`` is 0 where it has no
    divisor; ``leans_to`` is null where the word is equally frequent in both classes.
    """
    held = explode_words(labeled, "label", words=F.array_distinct("filtered_words"))
    per_word = held.groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("n_label_1"), F.count_if(F.col("label") == 0).alias("n_label_0")
    )
    posts = labeled.agg(F.count_if(F.col("label") == 1).alias("_posts_1"), F.count_if(F.col("label") == 0).alias("_posts_0"))
    a, b, all_1, all_0 = (F.col(c).cast("double") for c in ("n_label_1", "n_label_0", "_posts_1", "_posts_0"))
    # a * d - b * c, with c and d the posts without the word, is a * all_0 - b * all_1.
    more = a * all_0 - b * all_1
    divisor = (a + b) * (all_1 + all_0 - a - b) * all_1 * all_0
    return per_word.crossJoin(F.broadcast(posts)).select(
        "word",
        "n_label_1",
        "n_label_0",
        F.when(divisor == 0, 0.0).otherwise((all_1 + all_0) * more * more / divisor).alias("chi_square"),
        F.when(more > 0, 1).when(more < 0, 0).cast("int").alias("leans_to"),
    )


def unseen_by_month(texts: DataFrame, labeled: DataFrame) -> DataFrame:
    """Words of cleaned ``texts`` by UTC month of ``requested_at``, and how many of them no labeled post has.

    Returns month, n_words, n_unseen, unseen_share. A month whose texts have no words has a row
    with a null share.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    # The outer form keeps texts without words, as a null word.
    said = texts.select(F.trunc(day, "month").alias("month"), F.explode_outer("filtered_words").alias("word"))
    # Counted before the join, so that a very frequent word is one row a month.
    counts = said.groupBy("month", "word").agg(F.count("word").alias("n"))
    known = explode_words(labeled).distinct().withColumn("known", F.lit(True))
    unseen = F.when(F.col("known").isNull(), F.col("n")).otherwise(0)
    months = counts.join(known, "word", "left").groupBy("month").agg(F.sum("n").alias("n_words"), F.sum(unseen).alias("n_unseen"))
    return months.withColumn("unseen_share", F.try_divide("n_unseen", "n_words"))


def top_words_by_class(labeled: DataFrame, k: int = 50) -> DataFrame:
    """Each class's ``k`` most frequent words: target, rank, word, n (ties by ascending word)."""
    ranked = top_k(word_counts_by_class(labeled), ["target"], rank_order(), k)
    return ranked.select("target", F.col("rank").cast("int"), "word", "n")


def words_by_frequency(labeled: DataFrame) -> DataFrame:
    """Each class's whole vocabulary ranked 1, 2, ... by descending count, then word."""
    ranked = rank_all(word_counts_by_class(labeled), ["target"], rank_order())
    return ranked.select("target", "rank", "word", "n")


def word_frequency_report(labeled: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` words per class with the class's post, token and distinct-word totals.

    One scan and one word-count aggregate feed everything: ``posexplode_outer``
    keeps posts without words as a row with a null word, so counting first
    positions gives the posts per class, summing counts gives the tokens and
    counting words gives the vocabulary. The per-class totals are then tiny
    aggregates over the same shuffled counts.
    """
    exploded = labeled.select(
        F.col("label").alias("target"), F.posexplode_outer("filtered_words").alias("pos", "word")
    )
    counts = exploded.groupBy("target", "word").agg(
        F.count("word").alias("n"), F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("_starts")
    )
    totals = counts.groupBy("target").agg(
        F.sum("_starts").cast("bigint").alias("class_posts"),
        F.sum("n").cast("bigint").alias("class_tokens"),
        F.count("word").alias("class_words"),
    )
    # Filtering on the counts (not on the word key) keeps the filter above the
    # aggregate. It names ``_starts`` too, which is never negative, so column
    # pruning leaves both consumers the same aggregate and they share one scan,
    # one cleaning pass and one shuffle of the counts.
    top = top_k(counts.where((F.col("n") > 0) & (F.col("_starts") >= 0)), ["target"], rank_order(), k)
    # totals holds one row per class, so this join is broadcast.
    return top.join(F.broadcast(totals), "target").select(
        "target", F.col("rank").cast("int"), "word", "n", "class_posts", "class_tokens", "class_words"
    )


def chart_series(labeled: DataFrame, k: int = 20) -> DataFrame:
    """Rows behind three bar charts: class balance and each class's ``k`` top words."""
    counts = class_counts(labeled)
    balance = counts.select(
        F.lit("balance").alias("chart"),
        F.when(F.col("target") == 1, 1).otherwise(2).cast("int").alias("rank"),
        F.when(F.col("target") == 1, "Real").otherwise("fake").alias("category"),
        "n",
    )
    top = top_words_by_class(labeled, k).select(
        F.when(F.col("target") == 1, "real_words").otherwise("fake_words").alias("chart"),
        "rank",
        F.col("word").alias("category"),
        "n",
    )
    return balance.unionByName(top)


def top_words_by_keyword(labeled: DataFrame, k: int = 10) -> DataFrame:
    """Each keyword's ``k`` most frequent words over both classes; null keyword is its own group."""
    counts = (
        explode_words(labeled, "keyword")
        .groupBy("keyword", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k(counts, ["keyword"], rank_order(), k)
    return ranked.select("keyword", F.col("rank").cast("int"), "word", "n")


def word_idf(labeled: DataFrame) -> DataFrame:
    """Document frequency and ``ln((N+1)/(n_docs+1))`` of every word, without hashing."""
    n_docs = (
        explode_words(labeled, words=F.array_distinct("filtered_words"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )
    total = labeled.agg(F.count(F.lit(1)).alias("_n"))
    return n_docs.crossJoin(F.broadcast(total)).select(
        "word", "n_docs", F.log((F.col("_n") + 1) / (F.col("n_docs") + 1)).alias("idf")
    )


_LP = duckdb_labeled_ctes("lp")

_WORDS = _LP + ",\nwc AS (SELECT label AS target, word, count(*) AS n FROM (SELECT label, unnest(filtered_words) AS word FROM lp) GROUP BY ALL)"

_CLASSES = "cls AS (SELECT * FROM (VALUES (0), (1)) t(target))"

CLASS_COUNTS_SQL = (
    f"WITH {_LP},\n{_CLASSES}\n"
    "SELECT cls.target::INTEGER AS target, count(lp.label)::BIGINT AS n FROM cls LEFT JOIN lp ON lp.label = cls.target GROUP BY cls.target"
)

TOKEN_TOTAL_BY_CLASS_SQL = (
    f"WITH {_LP},\n{_CLASSES}\n"
    "SELECT cls.target::INTEGER AS target, coalesce(sum(lp.tokens), 0)::BIGINT AS n_tokens FROM cls LEFT JOIN lp ON lp.label = cls.target GROUP BY cls.target"
)

WORD_COUNTS_BY_CLASS_SQL = f"WITH {_WORDS}\nSELECT target::INTEGER AS target, word, n::BIGINT AS n FROM wc"

VOCABULARY_SIZE_BY_CLASS_SQL = (
    f"WITH {_WORDS},\n{_CLASSES}\n"
    "SELECT cls.target::INTEGER AS target, count(wc.word)::BIGINT AS n_words FROM cls LEFT JOIN wc ON wc.target = cls.target GROUP BY cls.target"
)

FLATTEN_TOKENS_SQL = (
    f"WITH {_LP}\n"
    "SELECT post_id, label::INTEGER AS target, (generate_subscripts(filtered_words, 1) - 1)::INTEGER AS pos, "
    "unnest(filtered_words) AS word FROM lp"
)

WORDS_BY_FREQUENCY_SQL = (
    f"WITH {_WORDS}\n"
    "SELECT target::INTEGER AS target, row_number() OVER (PARTITION BY target ORDER BY n DESC, word)::BIGINT AS rank, word, n::BIGINT AS n FROM wc"
)

WORD_FREQUENCY_REPORT_SQL = (
    f"WITH {_WORDS},\n"
    "ranked AS (SELECT target, row_number() OVER (PARTITION BY target ORDER BY n DESC, word) AS rank, word, n FROM wc),\n"
    "tot AS (SELECT label AS target, count(*) AS class_posts, sum(tokens) AS class_tokens FROM lp GROUP BY label),\n"
    "voc AS (SELECT target, count(*) AS class_words FROM wc GROUP BY target)\n"
    "SELECT r.target::INTEGER AS target, r.rank::INTEGER AS rank, r.word, r.n::BIGINT AS n, tot.class_posts::BIGINT AS class_posts, "
    "tot.class_tokens::BIGINT AS class_tokens, voc.class_words::BIGINT AS class_words "
    "FROM ranked r JOIN tot USING (target) JOIN voc USING (target) WHERE r.rank <= 50"
)

CHART_SERIES_SQL = (
    f"WITH {_WORDS},\n"
    "ranked AS (SELECT target, row_number() OVER (PARTITION BY target ORDER BY n DESC, word) AS rank, word, n FROM wc)\n"
    "SELECT 'balance' AS chart, 1 AS rank, 'Real' AS category, (SELECT count(*) FROM lp WHERE label = 1)::BIGINT AS n\n"
    "UNION ALL SELECT 'balance', 2, 'fake', (SELECT count(*) FROM lp WHERE label = 0)::BIGINT\n"
    "UNION ALL SELECT CASE WHEN target = 1 THEN 'real_words' ELSE 'fake_words' END, rank::INTEGER, word, n::BIGINT FROM ranked WHERE rank <= 20"
)

TOP_WORDS_BY_KEYWORD_SQL = (
    f"WITH {_LP},\n"
    "kc AS (SELECT keyword, word, count(*) AS n FROM (SELECT keyword, unnest(filtered_words) AS word FROM lp) GROUP BY ALL),\n"
    "ranked AS (SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, word) AS rank, word, n FROM kc)\n"
    "SELECT keyword, rank::INTEGER AS rank, word, n::BIGINT AS n FROM ranked WHERE rank <= 10"
)

WORD_IDF_SQL = (
    f"WITH {_LP},\n"
    "nd AS (SELECT word, count(*) AS n_docs FROM (SELECT unnest(list_distinct(filtered_words)) AS word FROM lp) GROUP BY word)\n"
    "SELECT word, n_docs::BIGINT AS n_docs, ln(((SELECT count(*) FROM lp) + 1) / (n_docs + 1)) AS idf FROM nd"
)

STREAMING_TOP_WORDS_SQL = (
    f"WITH {_WORDS},\n"
    "ranked AS (SELECT target, row_number() OVER (PARTITION BY target ORDER BY n DESC, word) AS rank, word, n FROM wc)\n"
    "SELECT target::INTEGER AS target, rank::INTEGER AS rank, word, n::BIGINT AS n FROM ranked WHERE rank <= 50"
)

WORD_CLASS_ASSOCIATION_SQL = (
    f"WITH {duckdb_labeled_ctes('lp')},\n"
    "held AS (SELECT label, unnest(list_distinct(filtered_words)) AS word FROM lp),\n"
    "w AS (SELECT word, count(*) FILTER (WHERE label = 1) AS a, count(*) FILTER (WHERE label = 0) AS b FROM held GROUP BY word),\n"
    "t AS (SELECT w.*, (SELECT count(*) FROM lp WHERE label = 1) - a AS c, (SELECT count(*) FROM lp WHERE label = 0) - b AS d FROM w)\n"
    "SELECT word, a AS n_label_1, b AS n_label_0, coalesce((a+b+c+d)::DOUBLE * (a*d - b*c)::DOUBLE ^ 2 "
    "/ nullif((a+b)::DOUBLE * (c+d) * (a+c) * (b+d), 0), 0) AS chi_square, "
    "CASE WHEN a*d > b*c THEN 1 WHEN a*d < b*c THEN 0 END AS leans_to FROM t"
)

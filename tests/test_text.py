"""Cleaning, tokenizing, stop words and label reading on small invented rows."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from postlens.functions import labels, text
from postlens.functions.stopwords import ENGLISH_STOP_WORDS
from postlens.operators import clean

# Invented posts with the cases the cleaning rules must handle.
CLEANING_CASES = [
    (
        "Bridge 'Closed' after M5.1 quake http://t.co/Ab12 via @desk",
        "Bridge Closed after M51 quake via desk",
        ["bridge", "closed", "m51", "quake", "via", "desk"],
    ),
    ("I'm sure there's smoke, I can't see", "i am sure there is smoke I can not see", ["sure", "smoke", "see"]),
    (
        "What's up? what's new? There's rain, I'll go",
        "what is up what is new there is rain i will go",
        ["new", "rain", "go"],
    ),
    (
        "Immediate help: Illinois has significant damage",
        "i ammediate help i willinois has significan not damage",
        ["ammediate", "help", "willinois", "significan", "damage"],
    ),
    ("don't panic &amp; stay #safe_now", "dont panic amp stay safenow", ["dont", "panic", "amp", "stay", "safenow"]),
    ("café ÉTÉ naïve", "café ÉTÉ naïve", ["caf", "na", "ve"]),
    ("wait… “fire”", "wait… “fire”", ["wait", "fire"]),
    ("fire fire FIRE", "fire fire FIRE", ["fire", "fire", "fire"]),
    ("HTTP://X.CO/a stays", "HTTPXCOa stays", ["httpxcoa", "stays"]),
    ("!!!", "", []),
    (None, "", []),
]


def test_clean_posts_cases(spark):
    rows = [(i, t) for i, (t, _, _) in enumerate(CLEANING_CASES)]
    df = spark.createDataFrame(rows, "post_id long, text string")
    out = {r.post_id: r for r in clean.clean_posts(df).collect()}
    for i, (_, new_text, filtered) in enumerate(CLEANING_CASES):
        assert out[i].new_text == new_text, (i, out[i].new_text)
        assert out[i].filtered_words == filtered, (i, out[i].filtered_words)
        assert out[i].tokens == len(filtered)


def test_clean_posts_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, None, "x")], "post_id long, text string, extra string")
    out = clean.clean_posts(df)
    assert out.count() == 3
    assert out.columns[:3] == ["post_id", "text", "extra"]


def test_tokenize_whitespace_follows_java_split(spark):
    cases = [(" A  b ", ["", "a", "", "b"]), ("", [""]), ("  ", []), ("a\tb\x0bc", ["a", "b", "c"])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.tokens for r in df.select("i", text.tokenize_whitespace("t").alias("tokens")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want


def test_strip_urls_is_case_sensitive_and_eats_one_space(spark):
    df = spark.createDataFrame([("see http://a.b/c  x",), ("Http://a.b stays",), (None,)], "t string")
    got = [r.s for r in df.select(text.strip_urls("t").alias("s")).collect()]
    # The link and one of the two spaces after it go; the other space stays.
    assert got == ["see  x", "Http://a.b stays", None]


def test_strip_punctuation_idempotent_and_ascii_only(spark):
    df = spark.createDataFrame([("wild-fire &amp; “quote” — ok…",)], "t string")
    once = df.select(text.strip_punctuation("t").alias("s"))
    twice = once.select(text.strip_punctuation("s").alias("s"))
    assert once.first().s == "wildfire amp “quote” — ok…"
    assert twice.first().s == once.first().s


def test_stop_words_equal_spark_default():
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_read_label(spark):
    cases = {"0": 0, "1": 1, " 1": 1, "0 ": 0, "01": 1, "+1": 1, "-1": -1, "1.0": None, "true": None, "": None,
             "O": None, "99999999999": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "target string")
    got = {r.target: r.label for r in df.select("target", labels.read_label("target").alias("label")).collect()}
    assert got == cases


def test_labeled_only_keeps_classes(spark):
    df = spark.createDataFrame([("0",), ("1",), ("2",), (None,), ("yes",), (" 1",)], "target string")
    assert sorted(r.label for r in clean.labeled_only(df).collect()) == [0, 1, 1]


def test_cleaning_plan_has_no_shuffle_or_python(spark, sf001):
    from postlens.plans import text_queries as tq

    plan = tq.remove_stop_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "BatchEvalPython" not in plan
    # Cleaning adds no shuffle; the one exchange allowed is the round-robin
    # spread of a table stored as fewer splits than there are cores.
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) <= 1
    assert all("RoundRobinPartitioning" in line for line in exchanges)


def test_spread_only_widens_narrow_scans(spark, tmp_path):
    from postlens.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    wide_path, narrow_path = str(tmp_path / "wide"), str(tmp_path / "narrow")
    spark.range(cores * 50).repartition(cores * 2).write.parquet(wide_path)
    spark.range(cores * 50).coalesce(1).write.parquet(narrow_path)
    wide = spark.read.parquet(wide_path)
    assert wide.rdd.getNumPartitions() >= cores
    assert spread(wide) is wide
    narrow = spread(spark.read.parquet(narrow_path))
    assert narrow.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in narrow.collect()) == list(range(cores * 50))


def test_explode_does_not_clean_twice(spark, sf001):
    from postlens.plans import text_queries as tq

    plan = tq.word_counts_by_class(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace(regexp_replace") == 1


def test_words_are_ascii(spark, sf001):
    from postlens.plans import text_queries as tq

    bad = tq.tokenize_words(spark, sf001).select(F.explode("words").alias("w")).where(~F.col("w").rlike("^[a-z0-9_]+$"))
    assert bad.count() == 0

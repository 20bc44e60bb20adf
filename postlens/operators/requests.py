"""Validating scoring requests against the settings the form offers.

A request carries a text, a model name and all eight settings as strings.
Double submits repeat a whole row under the same request id, so requests are
deduplicated by id first. Checks run in order and the first failure names the
reason: ``empty_text`` (null or exactly empty; white space passes),
``unknown_model`` (not exactly one of the offered model names) and
``bad_setting`` (one of the chosen model's own settings is not exactly one of
its offered values). Other models' settings are ignored.

The offered choices are joined as a table (one row per model, setting and
value), so Spark decides from their measured size whether to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTING_COLUMNS = (
    "num_trees",
    "max_depth",
    "seed",
    "smoothing",
    "max_iter",
    "reg_param",
    "standardization",
    "fit_intercept",
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; copies of a double submit are equal rows."""
    return requests.dropDuplicates(["request_id"])


def text_accepted(text_col: str = "text") -> F.Column:
    return F.col(text_col).isNotNull() & (F.col(text_col) != "")


def empty_text_guard(requests: DataFrame) -> DataFrame:
    """``request_id, accepted``: refused only for null or exactly empty text."""
    return distinct_requests(requests).select("request_id", text_accepted().alias("accepted"))


def _settings_long(requests: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in SETTING_COLUMNS)
    return requests.selectExpr("request_id", "model", f"stack({len(SETTING_COLUMNS)}, {pairs}) as (param, value)")


def validate_requests(requests: DataFrame, choices: DataFrame) -> DataFrame:
    """Distinct requests with ``accepted`` and ``reason`` appended."""
    reqs = distinct_requests(requests)
    offered = choices.select("model", "param", "value").distinct()
    models = offered.select(F.col("model").alias("_m")).distinct()
    own_params = offered.select("model", "param").distinct()
    bad = (
        _settings_long(reqs)
        .join(own_params, ["model", "param"])
        .join(offered.withColumn("_ok", F.lit(True)), ["model", "param", "value"], "left")
        .groupBy("request_id")
        .agg(F.max(F.col("_ok").isNull()).alias("_bad"))
    )
    joined = (
        reqs.join(models, reqs["model"] == models["_m"], "left")
        .join(bad, "request_id", "left")
    )
    reason = (
        F.when(~text_accepted(), F.lit("empty_text"))
        .when(F.col("_m").isNull(), F.lit("unknown_model"))
        .when(F.coalesce(F.col("_bad"), F.lit(False)), F.lit("bad_setting"))
    )
    return joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_m", "_bad")


def model_settings(requests: DataFrame, choices: DataFrame) -> DataFrame:
    """Requests with the settings that do not belong to their model set to null."""
    own = choices.groupBy("model").agg(F.collect_set("param").alias("_own"))
    withown = requests.join(own, "model", "left")
    cols = [
        F.when(F.array_contains(F.coalesce(F.col("_own"), F.array().cast("array<string>")), c), F.col(c)).alias(c)
        for c in SETTING_COLUMNS
    ]
    others = [c for c in requests.columns if c not in SETTING_COLUMNS]
    return withown.select(*others, *cols)


def distinct_settings(accepted: DataFrame, choices: DataFrame) -> DataFrame:
    """One row per distinct model setting of accepted requests, with its request count."""
    return (
        model_settings(accepted, choices)
        .groupBy("model", *SETTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )

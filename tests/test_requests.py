"""Request validation and settings on invented requests."""

import datetime as dt

import pytest

from postlens.operators import requests as rq

CHOICES = [
    ("Naive Bayesian Classifier", "smoothing", 1, "0", True),
    ("Naive Bayesian Classifier", "smoothing", 2, "10", False),
    ("Linear Support Vector Classification", "max_iter", 1, "5", True),
    ("Linear Support Vector Classification", "reg_param", 1, "2.0", True),
    ("Linear Support Vector Classification", "standardization", 1, "false", True),
    ("Linear Support Vector Classification", "fit_intercept", 1, "true", True),
]

T = dt.datetime(2020, 1, 1)
NB = "Naive Bayesian Classifier"
SVC = "Linear Support Vector Classification"


def _req(i, text, model, smoothing="10", max_iter="5", reg="2.0", std="false", icpt="true", trees="abc"):
    return (i, T, text, model, trees, "5", "0", smoothing, max_iter, reg, std, icpt)


SCHEMA = (
    "request_id long, requested_at timestamp, text string, model string, num_trees string, max_depth string, "
    "seed string, smoothing string, max_iter string, reg_param string, standardization string, fit_intercept string"
)


@pytest.fixture(scope="module")
def checked(spark):
    # Invented form submissions, one per rejection reason, plus a double submit.
    rows = [
        _req(1, "fire now", NB),
        _req(1, "fire now", NB),
        _req(2, "", NB),
        _req(3, None, SVC),
        _req(4, "   ", NB),
        _req(5, "text", "naive bayesian classifier"),
        _req(6, "text", None),
        _req(7, "text", NB, smoothing="-1"),
        _req(8, "text", NB, smoothing=None),
        _req(9, "text", SVC, reg="abc"),
        _req(10, "text", SVC, smoothing="abc"),
        _req(11, "", "Unknown", smoothing="abc"),
    ]
    reqs = spark.createDataFrame(rows, SCHEMA)
    choices = spark.createDataFrame(CHOICES, "model string, param string, choice_no int, value string, is_default boolean")
    return reqs, choices, {r.request_id: (r.accepted, r.reason) for r in rq.validate_requests(reqs, choices).collect()}


def test_first_reason(checked):
    _, _, got = checked
    assert got == {
        1: (True, None), 2: (False, "empty_text"), 3: (False, "empty_text"), 4: (True, None),
        5: (False, "unknown_model"), 6: (False, "unknown_model"), 7: (False, "bad_setting"),
        8: (False, "bad_setting"), 9: (False, "bad_setting"), 10: (True, None), 11: (False, "empty_text"),
    }


def test_empty_text_guard_counts_double_submit_once(spark, checked):
    reqs, _, _ = checked
    got = {r.request_id: r.accepted for r in rq.empty_text_guard(reqs).collect()}
    assert len(got) == 11 and got[1] and not got[2] and not got[3] and got[4]


def test_distinct_settings_null_other_models(spark, checked):
    reqs, choices, _ = checked
    accepted = rq.validate_requests(reqs, choices).where("accepted")
    rows = rq.distinct_settings(accepted, choices).collect()
    by_model = {(r.model, r.smoothing, r.max_iter, r.num_trees): r.n_requests for r in rows}
    assert by_model == {(NB, "10", None, None): 2, (SVC, None, "5", None): 1}

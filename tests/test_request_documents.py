"""Validation of invented JSON requests of every shape."""

import pytest

from postlens.operators.request_documents import validate_documents

NB, SVC = "Naive Bayesian Classifier", "Linear Support Vector Classification"
CHOICES = [(NB, "smoothing", "0"), (NB, "smoothing", "10"), (SVC, "reg_param", "0.0"), (SVC, "standardization", "false")]

# Made-up documents, some of them broken on purpose.
DOCUMENTS = {
    f'{{"text":"fire","model":"{NB}","settings":{{"smoothing":"10"}}}}': None,
    f'{{"text":"fire","model":"{NB}","settings":{{"smoothing":1e1}}}} ': None,
    f'{{"text":"fire","model":"{NB}","settings":{{"smoothing":"10.0"}}}}': "bad_setting",
    f'{{"text":"fire","model":"{NB}","settings":{{"smoothing":[10]}}}}': "bad_setting",
    f'{{"text":"fire","model":"{NB}","settings":{{"smoothing":true}}}}': "bad_setting",
    f'{{"text":"fire","model":"{NB}","settings":[{{"name":"smoothing","value":7}},3,{{"name":"smoothing","value":10}}]}}': None,
    f'{{"text":"fire","model":"{NB}"}}': "bad_setting",
    f'{{"text":"fire","model":"{SVC}","settings":{{"reg_param":-0,"standardization":false,"smoothing":"x"}}}}': None,
    f'{{"text":"fire","model":"{SVC}","settings":{{"reg_param":0,"standardization":"False"}}}}': "bad_setting",
    f'{{"text":"fire","model":"{SVC}","settings":{{"reg_param":0,"standardization":0}}}}': "bad_setting",
    f'{{"text":"","model":"{NB}","settings":{{"smoothing":"10"}}}}': "empty_text",
    f'{{"text":5,"model":"{NB}","settings":{{"smoothing":"10"}}}}': "empty_text",
    '{"text":"fire","settings":{}}': "unknown_model",
    '{"text":"fire","model":"other","settings":null}': "unknown_model",
    "[]": "empty_text",
    "null": "empty_text",
    '{"text":"fire"': "broken_document",
    '{"text":"fire"} x': "broken_document",
    '{"text":"fire"}]': "broken_document",
    '{"text":"fire"}}': "broken_document",
    '{"text":"fire"},{}': "broken_document",
    '{"text":"fire"},"more":1': "broken_document",
    "": "broken_document",
    None: "broken_document",
}


@pytest.fixture(scope="module")
def choices(spark):
    return spark.createDataFrame(CHOICES, "model string, param string, value string")


def test_reasons(spark, choices):
    rows = list(enumerate(DOCUMENTS))
    # The first document came twice.
    documents = spark.createDataFrame([rows[0], *rows], "request_id long, document string")
    got = [(r.document, r.accepted, r.reason) for r in validate_documents(documents, choices).orderBy("request_id").collect()]
    assert got == [(document, reason is None, reason) for document, reason in DOCUMENTS.items()]


def test_no_documents(spark, choices):
    assert validate_documents(spark.createDataFrame([], "request_id long, document string"), choices).collect() == []

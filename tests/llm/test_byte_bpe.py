"""Byte-level BPE against the tiktoken library."""

import random

import numpy as np
import pytest
import tiktoken

from postlens.llm.byte_bpe import PATTERN, Encoding, Vocabulary, decode_tokens, encode_texts, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_texts_round_trip(spark, ranks):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["It's  2 words\n \n here", "", None, " \t ", "déjà vu 中文 \U0001f600!", "x" * 500, "a  b   c ", "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in decode_tokens(encode_texts(docs, ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert (row.decoded.decode(), row.n_tokens) == (text, len(row.ids) // 4)


def test_edits_give_the_encoding_of_the_new_bytes(ranks):
    vocabulary, pick = Vocabulary(ranks), random.Random(1)
    for _ in range(200):
        data = bytes(pick.choice(b"the rain ab") for _ in range(pick.randint(0, 120)))
        encoding = Encoding(vocabulary, data)
        start = pick.randint(0, len(data))
        stop = pick.randint(start, len(data))
        encoding.replace(start, stop, b"an")
        encoding.append(b"ing")
        assert encoding.last == Encoding(vocabulary, data[:start] + b"an" + data[stop:] + b"ing").last

"""Approximate counts stay within their stated error of the exact ones."""

from postlens.operators import approx, features, words
from postlens.plans import text_queries as tq


def test_distinct_counts_within_bounds(spark, sf001):
    lp = tq.labeled_posts(spark, sf001).persist()
    exact_vocab = {r.target: r.n_words for r in words.vocabulary_size_by_class(lp).collect()}
    for r in approx.approx_vocabulary_size(lp).collect():
        assert abs(r.n_words - exact_vocab[r.target]) <= 0.05 * exact_vocab[r.target]
    exact_lists = features.feature_width(lp).first()["n_lists"]
    assert abs(approx.approx_feature_width(lp).first()["n_lists"] - exact_lists) <= 0.05 * exact_lists
    lp.unpersist()


def test_top_words_and_counts_within_bounds(spark, sf001):
    lp = tq.labeled_posts(spark, sf001).persist()
    counts = {0: {}, 1: {}}
    for r in words.word_counts_by_class(lp).collect():
        counts[r.target][r.word] = r.n
    found = {0: {}, 1: {}}
    for r in approx.approx_top_words(lp).collect():
        found[r.target][r.word] = r.n
    for c, exact in counts.items():
        total, last = sum(exact.values()), sorted(exact.values(), reverse=True)[49]
        assert len(found[c]) == 50
        assert all(abs(n - exact[w]) <= 0.001 * total for w, n in found[c].items())
        assert all(w in found[c] for w, n in exact.items() if n > last + 0.002 * total)
        assert all(exact[w] >= last - 0.002 * total for w in found[c])
    lp.unpersist()

"""Each query with a SQL statement of its result gives the same rows as DuckDB over the same tables."""

import pytest

from postlens.operators import words as w
from postlens.plans import feature_queries as fq
from postlens.plans import ingest_queries as iq
from postlens.plans import model_queries as mq
from postlens.plans import post_queries as pq
from postlens.plans import request_queries as rq
from postlens.plans import stream_queries as sq
from postlens.plans import text_queries as tq
from tests.support import assert_same_rows, sf_dir

CASES = [
    (tq.word_frequency_report, w.WORD_FREQUENCY_REPORT_SQL),
    (tq.clean_posts, tq.CLEAN_POSTS_SQL),
    (tq.strip_urls, tq.STRIP_URLS_SQL),
    (tq.strip_punctuation, tq.STRIP_PUNCTUATION_SQL),
    (tq.expand_contractions, tq.EXPAND_CONTRACTIONS_SQL),
    (tq.tokenize_whitespace, tq.TOKENIZE_WHITESPACE_SQL),
    (tq.tokenize_words, tq.TOKENIZE_WORDS_SQL),
    (tq.remove_stop_words, tq.REMOVE_STOP_WORDS_SQL),
    (tq.preview_rows, tq.PREVIEW_ROWS_SQL),
    (tq.flatten_tokens, w.FLATTEN_TOKENS_SQL),
    (tq.class_counts, w.CLASS_COUNTS_SQL),
    (tq.token_total_by_class, w.TOKEN_TOTAL_BY_CLASS_SQL),
    (tq.word_counts_by_class, w.WORD_COUNTS_BY_CLASS_SQL),
    (tq.vocabulary_size_by_class, w.VOCABULARY_SIZE_BY_CLASS_SQL),
    (tq.words_by_frequency, w.WORDS_BY_FREQUENCY_SQL),
    (tq.chart_series, w.CHART_SERIES_SQL),
    (tq.top_words_by_keyword, w.TOP_WORDS_BY_KEYWORD_SQL),
    (tq.word_class_association, w.WORD_CLASS_ASSOCIATION_SQL),
    (tq.word_idf, w.WORD_IDF_SQL),
    (pq.distinct_posts, pq.DISTINCT_POSTS_SQL),
    (pq.repeated_post_ids, pq.REPEATED_POST_IDS_SQL),
    (pq.conflicting_labels, pq.CONFLICTING_LABELS_SQL),
    (pq.keyword_class_balance, pq.KEYWORD_CLASS_BALANCE_SQL),
    (pq.keyword_normalized_balance, pq.KEYWORD_NORMALIZED_BALANCE_SQL),
    (pq.label_validation, pq.LABEL_VALIDATION_SQL),
    (pq.labeled_text_overlap, pq.LABELED_TEXT_OVERLAP_SQL),
    (pq.balanced_sample, pq.BALANCED_SAMPLE_SQL),
    (pq.spelling_variants, pq.SPELLING_VARIANTS_SQL),
    (fq.feature_width, fq.FEATURE_WIDTH_SQL),
    (fq.hashing_tf, fq.HASHING_TF_SQL),
    (fq.idf_fit, fq.IDF_FIT_SQL),
    (fq.tf_idf, fq.TF_IDF_SQL),
    (fq.hash_collision_report, fq.HASH_COLLISION_REPORT_SQL),
    (fq.label_index, fq.LABEL_INDEX_SQL),
    (fq.vector_index, fq.VECTOR_INDEX_SQL),
    (fq.train_test_split, fq.TRAIN_TEST_SPLIT_SQL),
    (fq.featurize_unlabeled_posts, fq.FEATURIZE_UNLABELED_POSTS_SQL),
    (mq.naive_bayes_classify, mq.NAIVE_BAYES_CLASSIFY_SQL),
    (mq.naive_bayes_model, mq.NAIVE_BAYES_MODEL_SQL),
    (mq.submission_export, mq.SUBMISSION_EXPORT_SQL),
    (rq.empty_text_guard, rq.EMPTY_TEXT_GUARD_SQL),
    (rq.request_validation, rq.REQUEST_VALIDATION_SQL),
    (rq.distinct_request_settings, rq.DISTINCT_REQUEST_SETTINGS_SQL),
    (rq.vocabulary_drift, rq.VOCABULARY_DRIFT_SQL),
    (rq.featurize_requests, rq.FEATURIZE_REQUESTS_SQL),
    (iq.typed_post_ingest, iq.TYPED_POST_INGEST_SQL),
    (iq.typed_ingest_by_record_type, iq.TYPED_INGEST_BY_RECORD_TYPE_SQL),
    (iq.ingest_reject_summary, iq.INGEST_REJECT_SUMMARY_SQL),
    (iq.select_by_position, iq.SELECT_BY_POSITION_SQL),
    (sq.streaming_class_counts, w.CLASS_COUNTS_SQL),
    (sq.streaming_word_counts, w.WORD_COUNTS_BY_CLASS_SQL),
    (sq.streaming_top_words, w.STREAMING_TOP_WORDS_SQL),
    (sq.streaming_line_ingest, iq.TYPED_POST_INGEST_SQL),
    (sq.streaming_request_scoring, sq.STREAMING_REQUEST_SCORING_SQL),
    (sq.streaming_word_bursts, sq.STREAMING_WORD_BURSTS_SQL),
    (sq.streaming_incident_rate, sq.STREAMING_INCIDENT_RATE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, query, sql, folder_name):
    folder = sf_dir("0.001") if folder_name == "sf0.001" else sf_dir("0.001").replace("sf0.001", "odd")
    assert_same_rows(query(spark, folder), sql, folder)

"""Each deterministic job against its reference SQL in DuckDB, on the smallest tables."""

from __future__ import annotations

import pytest

from somnia.plans import cleaning, forms, history, logs, survey, training

CASES = [
    (survey.survey_pandas_null_tokens, survey.SURVEY_NULL_TOKENS_SQL),
    (survey.first_seen_label_codes, survey.FIRST_SEEN_LABEL_CODES_SQL),
    (survey.apply_label_dictionary, survey.APPLY_LABEL_DICTIONARY_SQL),
    (survey.encode_label_fixed, survey.ENCODE_LABEL_FIXED_SQL),
    (survey.encode_survey_labels, survey.ENCODED_SURVEY_SQL),
    (survey.trainable_survey_rows, survey.TRAINABLE_ROWS_SQL),
    (survey.pandas_token_two_class_subset, survey.PANDAS_TOKEN_TWO_CLASS_SQL),
    (survey.keyed_split_80_20, survey.KEYED_SPLIT_SQL),
    (survey.exact_holdout_split, survey.EXACT_HOLDOUT_SQL),
    (survey.split_survey_exact, survey.SPLIT_SURVEY_EXACT_SQL),
    (survey.split_class_counts, survey.SPLIT_CLASS_COUNTS_SQL),
    (survey.feature_keyed_split, survey.FEATURE_KEYED_SPLIT_SQL),
    (survey.holdout_overlap_audit, survey.HOLDOUT_OVERLAP_SQL),
    (survey.survey_csv_round_trip, survey.SURVEY_CSV_ROUND_TRIP_SQL),
    (cleaning.harmonize_survey_spellings, cleaning.HARMONIZED_SURVEY_SQL),
    (training.category_frequency_index, training.CATEGORY_INDEX_SQL),
    (training.category_index_apply, training.CATEGORY_INDEX_APPLY_SQL),
    (training.assembled_feature_columns, training.ASSEMBLED_FEATURES_SQL),
    (training.standard_scale_features, training.STANDARD_FEATURES_SQL),
    (training.minmax_scale_features, training.MINMAX_FEATURES_SQL),
    (training.naive_bayes_fit, training.NAIVE_BAYES_SQL),
    (logs.prediction_files_scan, logs.USABLE_ROWS_SQL),
    (logs.coerce_logged_ids, logs.COERCE_LOGGED_IDS_SQL),
    (logs.person_prediction_rows, logs.PERSON_ROWS_SQL),
    (logs.latest_prediction_for_person, logs.LATEST_FOR_PERSON_SQL),
    (logs.latest_prediction_per_person, logs.LATEST_PER_PERSON_SQL),
    (logs.decode_logged_indices, logs.DECODE_LOGGED_INDICES_SQL),
    (logs.prediction_log_confusion, logs.PREDICTION_LOG_CONFUSION_SQL),
    (logs.prediction_log_accuracy, logs.PREDICTION_LOG_ACCURACY_SQL),
    (logs.prediction_log_weighted_precision, logs.PREDICTION_LOG_PRECISION_SQL),
    (logs.prediction_log_weighted_recall, logs.PREDICTION_LOG_RECALL_SQL),
    (logs.prediction_log_weighted_f1, logs.PREDICTION_LOG_F1_SQL),
    (logs.prediction_log_metrics_long, logs.PREDICTION_LOG_METRICS_LONG_SQL),
    (logs.submission_log_marker_lines, logs.MARKER_LINES_SQL),
    (logs.parse_predicted_names, logs.PARSED_NAMES_SQL),
    (logs.predicted_class_counts, logs.PREDICTED_CLASS_COUNTS_SQL),
    (logs.latest_prediction_at_submission, logs.PREDICTION_AT_SUBMISSION_SQL),
    (history.person_prediction_history, history.PREDICTION_HISTORY_SQL),
    (history.prediction_quality_by_group, history.QUALITY_BY_GROUP_SQL),
    (forms.validate_form_submissions, forms.VALIDATE_SUBMISSIONS_SQL),
    (forms.normalize_form_submissions, forms.NORMALIZE_SUBMISSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, small_dir, same_rows, job, sql):
    same_rows(job(spark, small_dir), duck, sql)

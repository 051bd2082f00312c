"""Each job with a DuckDB statement of its result agrees with it, on the
regular tables and on the copy with NULLs, repeats and repeated keys."""

import pytest

from compare import assert_same, duck_connection
from notesift.plans import daily, deployed, steps, text

CASES = {
    "daily_ingest": (lambda s, d, o: daily.daily_ingest(s, d, out_dir=o), daily.DAILY_INGEST_SQL),
    "select_new_notes": (lambda s, d, o: daily.select_new_notes(s, d, out_dir=o), daily.SELECT_NEW_NOTES_SQL),
    "new_note_key_sentences": (lambda s, d, o: daily.new_note_key_sentences(s, d), daily.NEW_NOTE_KEY_SENTENCES_SQL),
    "project_documents": (lambda s, d, o: steps.project_documents(s, d), steps.PROJECT_DOCUMENTS_SQL),
    "keyword_filter": (lambda s, d, o: steps.keyword_filter(s, d), steps.KEYWORD_FILTER_SQL),
    "whole_word_filter": (lambda s, d, o: steps.whole_word_filter(s, d), steps.WHOLE_WORD_FILTER_SQL),
    "created_on_day": (lambda s, d, o: steps.created_on_day(s, d), steps.CREATED_ON_DAY_SQL),
    "recent_revisions": (lambda s, d, o: steps.recent_revisions(s, d), steps.RECENT_REVISIONS_SQL),
    "exclude_known": (lambda s, d, o: steps.exclude_known(s, d), steps.EXCLUDE_KNOWN_SQL),
    "distinct_registry_keys": (lambda s, d, o: steps.distinct_registry_keys(s, d), steps.DISTINCT_REGISTRY_KEYS_SQL),
    "profile_tables": (lambda s, d, o: steps.profile_tables(s, d), steps.PROFILE_TABLES_SQL),
    "split_sentences": (lambda s, d, o: text.split_sentences(s, d), text.SPLIT_SENTENCES_SQL),
    "key_sentences": (lambda s, d, o: text.key_sentences(s, d), text.KEY_SENTENCES_SQL),
    "normalize_text": (lambda s, d, o: text.normalize_text(s, d), text.NORMALIZE_TEXT_SQL),
    "mask_numbers": (lambda s, d, o: text.mask_numbers(s, d), text.MASK_NUMBERS_SQL),
    "clean_for_training": (lambda s, d, o: text.clean_for_training(s, d), text.CLEAN_FOR_TRAINING_SQL),
    "top_features_deployed": (lambda s, d, o: deployed.top_features_deployed(s, d), deployed.TOP_FEATURES_DEPLOYED_SQL),
    "daily_stage_volumes": (lambda s, d, o: daily.daily_stage_volumes(s, d), daily.DAILY_STAGE_VOLUMES_SQL),
    "tokenize_words": (lambda s, d, o: text.tokenize_words(s, d), text.TOKENIZE_WORDS_SQL),
    "remove_stopwords": (lambda s, d, o: text.remove_stopwords(s, d), text.REMOVE_STOPWORDS_SQL),
    "ngrams": (lambda s, d, o: text.ngrams(s, d), text.NGRAMS_SQL),
    "term_counts": (lambda s, d, o: text.term_counts(s, d), text.TERM_COUNTS_SQL),
    "tfidf_deployed_vocabulary": (lambda s, d, o: deployed.tfidf_deployed_vocabulary(s, d),
                                  deployed.TFIDF_DEPLOYED_VOCABULARY_SQL),
    "predict_deployed_model": (lambda s, d, o: deployed.predict_deployed_model(s, d),
                               deployed.PREDICT_DEPLOYED_MODEL_SQL),
    "model_round_trip": (lambda s, d, o: deployed.model_round_trip(s, d, out_dir=o), deployed.MODEL_ROUND_TRIP_SQL),
    "accuracy": (lambda s, d, o: deployed.accuracy(s, d), deployed.ACCURACY_SQL),
    "confusion_matrix": (lambda s, d, o: deployed.confusion_matrix(s, d), deployed.CONFUSION_MATRIX_SQL),
    "classification_report": (lambda s, d, o: deployed.classification_report(s, d),
                              deployed.CLASSIFICATION_REPORT_SQL),
    "evaluate_deployed_model": (lambda s, d, o: deployed.evaluate_deployed_model(s, d),
                                deployed.EVALUATE_DEPLOYED_MODEL_SQL),
    "correct_spelling": (lambda s, d, o: text.correct_spelling(s, d), text.CORRECT_SPELLING_SQL),
    "expand_abbreviations": (lambda s, d, o: text.expand_abbreviations(s, d), text.EXPAND_ABBREVIATIONS_SQL),
    "spelling_corrections": (lambda s, d, o: text.spelling_corrections(s, d), text.SPELLING_CORRECTIONS_SQL),
    "clean_for_scoring": (lambda s, d, o: text.clean_for_scoring(s, d), text.CLEAN_FOR_SCORING_SQL),
    "classify_daily": (lambda s, d, o: daily.classify_daily(s, d, out_dir=o), daily.CLASSIFY_DAILY_SQL),
    "daily_run": (lambda s, d, o: daily.daily_run(s, d, out_dir=o), daily.CLASSIFY_DAILY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, name, folder, out_dir):
    from conftest import data_dir
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same(job(spark, d, out_dir), duck_connection(d), sql)

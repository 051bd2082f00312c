"""The training job and its parts: clean the labelled corpus, build TF-IDF
n-gram features, split, tune C and class weighting by stratified five-fold
cross-validation, refit, evaluate on the hold-out and save the model.

Features are computed once and persisted; of the 12 x 5 fold fits, those with
equal C then share every pass over the cached vectors.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as ev
from ..operators import linear_fits as lf
from ..operators import model as md
from ..operators.cleaning import clean_for_training as clean_training_text, text_to_terms
from ..operators.deployed import TermModel
from ..operators.features import fit_vocabulary as fit_vocab, prune_vocabulary as prune_vocab, tfidf
from ..operators.profile import profile_table
from ..presets import NGRAM_RANGE, TRAINING_KEYWORDS, default_stop_words
from ..session import job_dir, prepare_session
from ..sources import tables as tb
from .text import VERSION_KEY, note_terms

log = logging.getLogger(__name__)


@dataclass
class Prepared:
    """The labelled corpus turned into features, with its split and folds."""
    rows: DataFrame          # pt_id, text, label, parsed_text, terms, h, split, term_ids, weights
    vocab: DataFrame         # term, doc_freq, idf, term_id, first_term, n_together
    n_terms: int             # different term_ids
    train: DataFrame         # training rows with fold
    test: DataFrame
    stop_words: list
    ngram_range: tuple


def labelled_terms(labelled: DataFrame, stop_words=None, ngram_range=NGRAM_RANGE) -> DataFrame:
    """Labelled rows with parsed_text and their terms."""
    cleaned = clean_training_text(labelled, "text", "parsed_text")
    return text_to_terms(cleaned, "parsed_text", "terms", stop_words, ngram_range)


def prepare(labelled: DataFrame, seed: int = md.SPLIT_SEED, test_size: float = md.TEST_SIZE,
            k: int = md.N_FOLDS, stop_words=None, ngram_range=NGRAM_RANGE) -> Prepared:
    words = default_stop_words() if stop_words is None else list(stop_words)
    docs = md.split_train_test(labelled_terms(labelled, words, ngram_range), seed, test_size, keep_hash=True)
    return prepare_split(docs, k=k, stop_words=words, ngram_range=ngram_range)


def prepare_split(docs: DataFrame, vocabulary_rows: str = "true", k: int = md.N_FOLDS, stop_words=None,
                  ngram_range=NGRAM_RANGE) -> Prepared:
    """Features of rows that have their terms, hash ``h`` and ``split`` already.

    The vocabulary is learned from the rows that the condition
    ``vocabulary_rows`` selects."""
    words = default_stop_words() if stop_words is None else list(stop_words)
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    vocab = md.group_terms(docs, fit_vocab(docs.filter(vocabulary_rows))).persist(StorageLevel.MEMORY_AND_DISK)
    columns = md.columns_of(vocab)
    vectors = md.vectorize(docs, columns).persist(StorageLevel.MEMORY_AND_DISK)
    train = md.assign_folds(vectors.filter(F.col("split") == "train"), k)
    train = md.sized_for_fitting(train).persist(StorageLevel.MEMORY_AND_DISK)
    test = vectors.filter(F.col("split") == "test")
    return Prepared(vectors, vocab, columns.count(), train, test, words, tuple(ngram_range))


@dataclass
class SearchResult:
    scores: DataFrame        # C, class_weight, mean_accuracy, rank
    best: md.FittedLinear    # refit on all training rows
    best_score: float


def grid_search_prepared(prep: Prepared, Cs=md.GRID_C, weights=md.GRID_WEIGHTS, k: int = md.N_FOLDS) -> SearchResult:
    """Mean fold accuracy of every candidate; the best (highest accuracy, then
    smaller C, then no weighting) is refit on all training rows.  Class weights
    are recomputed for every fit.  An empty fold has no say."""
    train = prep.train
    per_fold = {}
    for r in train.groupBy("fold", "label").count().collect():
        per_fold.setdefault(r["fold"], {})[r["label"]] = r["count"]
    totals = {c: sum(v.get(c, 0) for v in per_fold.values()) for c in (0, 1)}
    if not per_fold:
        raise ValueError("no training rows")
    tasks = [(C, weight, fold) for C, weight in md.grid_candidates(Cs, weights) for fold in range(k) if fold in per_fold]
    fits = []
    for C, weight, fold in tasks:
        rest = {c: totals[c] - per_fold[fold].get(c, 0) for c in (0, 1)}
        fits.append(lf.Fit(C, md.weights_from_counts(rest, weight), fold, weight))
    with lf.Rows(train) as rows:
        fitted = lf.fit_all(rows, fits, prep.n_terms, lf.FOLD_TOLERANCE)
        shares = lf.left_out_accuracy(rows, fits, fitted)
    results = [(C, weight, float(share)) for (C, weight, _), share in zip(tasks, shares)]
    means = {}
    for C, weight, acc in results:
        means.setdefault((C, weight), []).append(acc)
    scored = [(float(C), w, sum(v) / len(v)) for (C, w), v in means.items()]
    # Means of equal fold results may differ in the last bit; rank on a rounded value.
    scored.sort(key=lambda r: (-round(r[2], 12), r[0], weights.index(r[1])))
    rows = [(C, w, acc, i + 1) for i, (C, w, acc) in enumerate(scored)]
    spark = train.sparkSession
    scores = spark.createDataFrame(rows, "C double, class_weight string, mean_accuracy double, rank int")
    best_C, best_w, best_acc = scored[0]
    start = fitted[:, [task[:2] == (best_C, best_w) for task in tasks]].mean(1)
    best = md.fit_classifier(train, prep.n_terms, best_C, best_w, totals, start)
    return SearchResult(scores, best, best_acc)


def coefficient_table(prep: Prepared, fitted: md.FittedLinear) -> DataFrame:
    """``(term, idf, coef)`` of a fitted model."""
    numbered = pa.table({"term_id": np.arange(prep.n_terms, dtype=np.int32), "coef": fitted.coefficients})
    terms = prep.vocab.join(prep.rows.sparkSession.createDataFrame(numbered), "term_id")
    return terms.select("term", "idf", (F.col("coef") / F.sqrt("n_together")).alias("coef"))


def to_term_model(prep: Prepared, fitted: md.FittedLinear) -> TermModel:
    return TermModel(terms=coefficient_table(prep, fitted), intercept=fitted.intercept,
                     keywords=TRAINING_KEYWORDS, stop_words=tuple(prep.stop_words),
                     ngram_range=prep.ngram_range,
                     extra={"C": fitted.C, "class_weight": fitted.class_weight})


def test_predictions(prep: Prepared, fitted: md.FittedLinear) -> DataFrame:
    scored = lf.with_margin(prep.test, fitted.coefficients, fitted.intercept)
    return scored.withColumn("predicted_label", (F.col("margin") > 0).cast("int"))


# -- jobs over a data folder ------------------------------------------------

def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return tb.labelled_notes(spark, data_dir)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every n-gram of the labelled corpus with document frequency and idf."""
    return fit_vocab(labelled_terms(_labelled(spark, data_dir)))


def prune_vocabulary(spark: SparkSession, data_dir: str, min_df: int = 2,
                     max_terms: int | None = 50000) -> DataFrame:
    return prune_vocab(fit_vocabulary(spark, data_dir), min_df, max_terms)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note version weighted over the training vocabulary."""
    return tfidf(note_terms(spark, data_dir), VERSION_KEY, fit_vocabulary(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str, seed: int = md.SPLIT_SEED,
                     test_size: float = md.TEST_SIZE) -> DataFrame:
    return md.split_train_test(_labelled(spark, data_dir), seed, test_size).select("pt_id", "text", "label", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = md.split_train_test(_labelled(spark, data_dir)).filter(F.col("split") == "train")
    return md.class_weight_table(train)


def assign_folds(spark: SparkSession, data_dir: str, k: int = md.N_FOLDS) -> DataFrame:
    split = md.split_train_test(_labelled(spark, data_dir), keep_hash=True)
    train = split.filter(F.col("split") == "train")
    return md.assign_folds(train, k).select("pt_id", "text", "label", "fold")


def fit_classifier(spark: SparkSession, data_dir: str, C: float = 1.0, class_weight: str = "none") -> DataFrame:
    """Coefficients per vocabulary term, and the intercept under term NULL."""
    prep = prepare(_labelled(spark, data_dir))
    fitted = md.fit_classifier(prep.train, prep.n_terms, C, class_weight)
    coefs = coefficient_table(prep, fitted).select("term", "coef")
    intercept = spark.createDataFrame([(None, fitted.intercept)], "term string, coef double")
    return coefs.unionByName(intercept)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_search_prepared(prepare(_labelled(spark, data_dir))).scores


def holdout_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classification report of the tuned model on the held-out rows; the
    confusion matrix is written beside it."""
    prep = prepare(_labelled(spark, data_dir))
    search = grid_search_prepared(prep)
    preds = test_predictions(prep, search.best).persist(StorageLevel.MEMORY_AND_DISK)
    root = out_dir or job_dir(spark, "holdout_evaluation", data_dir)
    matrix = ev.confusion_matrix(preds)
    matrix.coalesce(1).write.mode("overwrite").parquet(f"{root}/confusion_matrix")
    log.info("hold-out confusion matrix: %s", [tuple(r) for r in matrix.collect()])
    return ev.classification_report(preds)


def top_features_trained(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    prep = prepare(_labelled(spark, data_dir))
    search = grid_search_prepared(prep)
    return ev.top_features(coefficient_table(prep, search.best), n)


def train_model(spark: SparkSession, labelled: DataFrame, model_path: str, report_dir: str):
    """Run the whole training job; returns (metrics rows, saved model)."""
    profile = profile_table(labelled, "labelled_notes")
    profile.coalesce(1).write.mode("overwrite").parquet(f"{report_dir}/profile")
    prep = prepare(labelled)
    search = grid_search_prepared(prep)
    search.scores.coalesce(1).write.mode("overwrite").parquet(f"{report_dir}/grid_search")
    preds = test_predictions(prep, search.best).persist(StorageLevel.MEMORY_AND_DISK)
    ev.classification_report(preds).coalesce(1).write.mode("overwrite").parquet(f"{report_dir}/report")
    ev.confusion_matrix(preds).coalesce(1).write.mode("overwrite").parquet(f"{report_dir}/confusion_matrix")
    model = to_term_model(prep, search.best)
    ev.top_features(model.terms, 10).coalesce(1).write.mode("overwrite").parquet(f"{report_dir}/top_features")
    model.save(model_path)
    summary = ev.summary_metrics(preds).first()
    counts = prep.rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "train").alias("tr"),
                           F.count_if(F.col("split") == "test").alias("te")).first()
    metrics = [
        ("n_rows", counts["n"]), ("n_train", counts["tr"]), ("n_test", counts["te"]),
        ("n_terms", prep.vocab.count()), ("best_C", search.best.C),
        ("best_balanced", 1 if search.best.class_weight == "balanced" else 0),
        ("cv_accuracy", search.best_score), ("test_accuracy", summary["accuracy"]),
        ("test_macro_f1", summary["macro_f1"]), ("test_f1_class_1", summary["f1_class_1"]),
    ]
    rows = [(name, None if v is None else float(v)) for name, v in metrics]
    return spark.createDataFrame(rows, "metric string, value double"), model


def train_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training job; the model is saved under the job folder."""
    root = out_dir or job_dir(spark, "train_classifier", data_dir)
    metrics, _ = train_model(spark, _labelled(spark, data_dir), f"{root}/model", f"{root}/report")
    return metrics


def classify_daily_trained_model(spark: SparkSession, data_dir: str, as_of=None,
                                 out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Score the day's new notes with the model the training job saved.

    The model is read from the training job's folder for the same data (or
    ``model_dir``); when none has been saved there yet, the training job runs
    first and saves it."""
    from . import daily
    from ..sources.batches import path_exists
    train_root = model_dir or job_dir(spark, "train_classifier", data_dir)
    model_path = f"{train_root}/model"
    if not path_exists(spark, f"{model_path}/settings"):
        train_model(spark, _labelled(spark, data_dir), model_path, f"{train_root}/report")
    model = TermModel.load(spark, model_path)
    root = out_dir or job_dir(spark, "classify_daily_trained_model", data_dir)
    return daily.classify_daily(spark, data_dir, as_of or daily.DEFAULT_AS_OF, out_dir=f"{root}/daily",
                                model=model, preset="scoring")

"""Jobs around the deployed model: TF-IDF weights, scores, evaluation on the
labelled corpus, top features, and a save/load round trip.

The deployed model is the ``model_terms`` table: one row per version and
vocabulary term with idf, coefficient and intercept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as ev
from ..operators.cleaning import clean_for_scoring
from ..operators.deployed import TermModel, deployed_model, model_versions
from ..operators.features import tfidf, with_prediction, linear_margin
from ..session import job_dir, prepare_session
from ..sources import tables as tb
from ..functions import sql as sq
from ..presets import SCORING_KEYWORDS, default_stop_words
from .text import TERM_COUNTS_SQL, VERSION_KEY, note_terms

DEFAULT_MODEL_VERSION = 2


def _model(spark: SparkSession, data_dir: str, model_version: int) -> TermModel:
    prepare_session(spark)
    return deployed_model(tb.model_terms(spark, data_dir), model_version)


def tfidf_deployed_vocabulary(spark: SparkSession, data_dir: str,
                              model_version: int = DEFAULT_MODEL_VERSION) -> DataFrame:
    """TF-IDF weights of every note version over the deployed vocabulary."""
    model = _model(spark, data_dir, model_version)
    return tfidf(note_terms(spark, data_dir), VERSION_KEY, model.terms)


def predict_deployed_model(spark: SparkSession, data_dir: str,
                           model_version: int = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Margin, probability and label of every note version."""
    model = _model(spark, data_dir, model_version)
    margins = linear_margin(note_terms(spark, data_dir), VERSION_KEY, model.terms, model.intercept)
    return with_prediction(margins).select(*VERSION_KEY, "margin", "probability", "predicted_label")


def score_labelled(labelled: DataFrame, model: TermModel) -> DataFrame:
    """Labelled rows (repeats kept) with margin and predicted_label, the text
    cleaned as for scoring without dictionaries."""
    cleaned = clean_for_scoring(labelled, text_col="text", preset=model.keywords)
    return model.score_clean_text(cleaned, clean_col="clean_text")


def labelled_predictions(spark: SparkSession, data_dir: str,
                         model_version: int = DEFAULT_MODEL_VERSION) -> DataFrame:
    model = _model(spark, data_dir, model_version)
    return score_labelled(tb.labelled_notes(spark, data_dir), model)


def evaluate_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and F1 of every deployed model version on the labelled corpus."""
    prepare_session(spark)
    terms = tb.model_terms(spark, data_dir)
    labelled = tb.labelled_notes(spark, data_dir)
    parts = []
    for version in model_versions(terms):
        scored = score_labelled(labelled, deployed_model(terms, version))
        parts.append(ev.summary_metrics(scored).select(F.lit(version).cast("int").alias("model_version"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def accuracy(spark: SparkSession, data_dir: str, model_version: int = DEFAULT_MODEL_VERSION) -> DataFrame:
    return ev.accuracy(labelled_predictions(spark, data_dir, model_version))


def classification_report(spark: SparkSession, data_dir: str,
                          model_version: int = DEFAULT_MODEL_VERSION) -> DataFrame:
    return ev.classification_report(labelled_predictions(spark, data_dir, model_version))


def confusion_matrix(spark: SparkSession, data_dir: str,
                     model_version: int = DEFAULT_MODEL_VERSION) -> DataFrame:
    return ev.confusion_matrix(labelled_predictions(spark, data_dir, model_version))


def top_features_deployed(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n terms with the largest |coef| in each deployed model version."""
    prepare_session(spark)
    terms = tb.model_terms(spark, data_dir)
    return ev.top_features(terms, n, group_cols=["model_version"])


def model_round_trip(spark: SparkSession, data_dir: str, model_version: int = DEFAULT_MODEL_VERSION,
                     out_dir: str | None = None) -> DataFrame:
    """Save the deployed model with its text settings (twice, to the same
    place), load it in a new session and score the labelled corpus."""
    model = _model(spark, data_dir, model_version)
    path = out_dir or f"{job_dir(spark, 'model_round_trip', data_dir)}/model_v{model_version}"
    model.save(path)
    model.save(path)
    other = spark.newSession()
    prepare_session(other)
    loaded = TermModel.load(other, path)
    scored = score_labelled(tb.labelled_notes(other, data_dir), loaded)
    return scored.select("pt_id", "label", "margin", "predicted_label")


# -- the same results in DuckDB SQL, as an independent statement for tests ----

TOP_FEATURES_DEPLOYED_SQL = (
    "SELECT model_version, rank, feature, importance, coef FROM ("
    "SELECT model_version, CAST(row_number() OVER (PARTITION BY model_version ORDER BY abs(coef) DESC, term) "
    "AS INTEGER) AS rank, term AS feature, abs(coef) AS importance, coef FROM model_terms) WHERE rank <= 10")

TFIDF_DEPLOYED_VOCABULARY_SQL = f"""
WITH tc AS ({TERM_COUNTS_SQL}),
w AS (SELECT doc_uid, doc_version, term, tf * idf AS w
      FROM tc JOIN (SELECT term, idf FROM model_terms WHERE model_version = {DEFAULT_MODEL_VERSION}) m USING (term))
SELECT doc_uid, doc_version, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_uid, doc_version)) AS weight FROM w
"""

PREDICT_DEPLOYED_MODEL_SQL = f"""
WITH tc AS ({TERM_COUNTS_SQL}),
m AS (SELECT term, idf, coef FROM model_terms WHERE model_version = {DEFAULT_MODEL_VERSION}),
s AS (SELECT doc_uid, doc_version, sum(tf * idf * coef) AS dot, sum(tf * idf * tf * idf) AS sq
      FROM tc JOIN m USING (term) GROUP BY ALL),
b AS (SELECT any_value(intercept) AS b FROM model_terms WHERE model_version = {DEFAULT_MODEL_VERSION}),
r AS (SELECT v.doc_uid, v.doc_version, b.b + coalesce(s.dot / sqrt(s.sq), 0) AS margin
      FROM {sq.NOTE_VERSIONS} v LEFT JOIN s USING (doc_uid, doc_version), b)
SELECT doc_uid, doc_version, margin, 1 / (1 + exp(-margin)) AS probability,
       CASE WHEN margin > 0 THEN 1 ELSE 0 END AS predicted_label FROM r
"""

# Every labelled row scored by every model version: (model_version, pt_id, label, margin, predicted_label).
LABELLED_SCORES_SQL = f"""
WITH lab AS (SELECT row_number() OVER () AS rid, pt_id, label, text FROM labelled_notes),
lt AS (SELECT rid, unnest(terms) AS term FROM {sq.terms_of('lab', 'rid', 'text', SCORING_KEYWORDS, default_stop_words())}),
tc AS (SELECT rid, term, count(*) AS tf FROM lt GROUP BY ALL),
s AS (SELECT model_version, rid, sum(tf * idf * coef) AS dot, sum(tf * idf * tf * idf) AS sq
      FROM tc JOIN model_terms USING (term) GROUP BY ALL),
v AS (SELECT model_version, any_value(intercept) AS b FROM model_terms GROUP BY model_version),
r AS (SELECT v.model_version, lab.pt_id, lab.label, v.b + coalesce(s.dot / sqrt(s.sq), 0) AS margin
      FROM lab CROSS JOIN v LEFT JOIN s ON s.rid = lab.rid AND s.model_version = v.model_version)
SELECT *, CASE WHEN margin > 0 THEN 1 ELSE 0 END AS predicted_label FROM r
"""

MODEL_ROUND_TRIP_SQL = (f"SELECT pt_id, label, margin, predicted_label FROM ({LABELLED_SCORES_SQL}) "
                        f"WHERE model_version = {DEFAULT_MODEL_VERSION}")

ACCURACY_SQL = (f"SELECT count(*) AS n_rows, count(*) FILTER (WHERE label = predicted_label) AS n_correct, "
                f"CASE WHEN count(*) = 0 THEN NULL ELSE "
                f"(count(*) FILTER (WHERE label = predicted_label)) / count(*) END AS accuracy "
                f"FROM ({MODEL_ROUND_TRIP_SQL})")

CONFUSION_MATRIX_SQL = f"""
SELECT g.label, g.prediction, count(p.label) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)
LEFT JOIN ({MODEL_ROUND_TRIP_SQL}) p ON p.label = g.label AND p.predicted_label = g.prediction
GROUP BY g.label, g.prediction
"""

_CELLS = """count(*) FILTER (WHERE label = 0 AND predicted_label = 0) AS tn,
count(*) FILTER (WHERE label = 0 AND predicted_label = 1) AS fp,
count(*) FILTER (WHERE label = 1 AND predicted_label = 0) AS fn,
count(*) FILTER (WHERE label = 1 AND predicted_label = 1) AS tp, count(*) AS n"""

_RATIOS = """
p AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
             CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
             tn + fp AS s0, tp + fn AS s1 FROM p)"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT {_CELLS} FROM ({MODEL_ROUND_TRIP_SQL})), {_RATIOS}
SELECT '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
                 CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END,
                 CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
"""

EVALUATE_DEPLOYED_MODEL_SQL = f"""
WITH c AS (SELECT model_version, {_CELLS} FROM ({LABELLED_SCORES_SQL}) GROUP BY model_version), {_RATIOS}
SELECT CAST(model_version AS INTEGER) AS model_version, n AS n_rows,
       CASE WHEN n = 0 THEN NULL ELSE (tp + tn) / n END AS accuracy, f1 AS f1_class_1,
       (f0 + f1) / 2 AS macro_f1, CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END AS weighted_f1 FROM f
"""

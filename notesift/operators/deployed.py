"""A linear TF-IDF text model held as a table: one row per vocabulary term with
its idf and coefficient, plus an intercept and the text settings that turn a
note into terms.

Keeping the vocabulary as a table (rather than an in-driver vocabulary list)
lets scoring join it like any other lookup: broadcast while it is small, a
shuffle join when a model grows to millions of n-grams.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..presets import NGRAM_RANGE, SCORING_KEYWORDS, default_stop_words
from .cleaning import clean_for_scoring, text_to_terms
from .dictionaries import TEXT_KEY, with_text_key
from .features import linear_margin, tfidf, with_prediction

SETTINGS_FILE = "settings"
TERMS_FILE = "terms"


@dataclass
class TermModel:
    terms: DataFrame                       # term, idf, coef
    intercept: float
    keywords: tuple = SCORING_KEYWORDS
    stop_words: tuple | None = None
    ngram_range: tuple = NGRAM_RANGE
    extra: dict = field(default_factory=dict)

    def resolved_stop_words(self) -> list[str]:
        return default_stop_words() if self.stop_words is None else list(self.stop_words)

    def settings(self) -> dict:
        return {
            "intercept": float(self.intercept),
            "keywords": list(self.keywords),
            "stop_words": self.resolved_stop_words(),
            "ngram_range": list(self.ngram_range),
            **self.extra,
        }

    # -- persistence -----------------------------------------------------
    def save(self, path: str) -> None:
        """Write terms as Parquet and settings as one JSON row; saving again to
        the same place replaces both."""
        spark = self.terms.sparkSession
        self.terms.select("term", F.col("idf").cast("double"), F.col("coef").cast("double")) \
            .write.mode("overwrite").parquet(f"{path}/{TERMS_FILE}")
        spark.createDataFrame([(json.dumps(self.settings(), sort_keys=True),)], "settings string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/{SETTINGS_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermModel":
        raw = spark.read.text(f"{path}/{SETTINGS_FILE}").first()[0]
        settings = json.loads(raw)
        terms = spark.read.parquet(f"{path}/{TERMS_FILE}")
        known = {"intercept", "keywords", "stop_words", "ngram_range"}
        return cls(terms=terms, intercept=settings["intercept"],
                   keywords=tuple(settings["keywords"]), stop_words=tuple(settings["stop_words"]),
                   ngram_range=tuple(settings["ngram_range"]),
                   extra={k: v for k, v in settings.items() if k not in known})

    # -- scoring ---------------------------------------------------------
    def terms_of(self, df: DataFrame, clean_col: str, out_col: str = "terms") -> DataFrame:
        return text_to_terms(df, clean_col, out_col, self.resolved_stop_words(), tuple(self.ngram_range))

    def margins(self, df: DataFrame, key_cols, clean_col: str) -> DataFrame:
        """``(key..., margin)`` from already cleaned text."""
        with_terms = self.terms_of(df.select(*key_cols, clean_col), clean_col)
        return linear_margin(with_terms, key_cols, self.terms, self.intercept)

    def weights(self, df: DataFrame, key_cols, clean_col: str) -> DataFrame:
        with_terms = self.terms_of(df.select(*key_cols, clean_col), clean_col)
        return tfidf(with_terms, key_cols, self.terms)

    def score_clean_text(self, df: DataFrame, clean_col: str = "clean_text") -> DataFrame:
        """Adds margin, probability and predicted_label to rows of cleaned text.

        Each distinct text is scored once and joined back by its digest, so
        repeated rows and notes that share a text cost nothing extra.  NULL
        and '' score the intercept."""
        keyed = with_text_key(df, clean_col)
        texts = keyed.filter(F.length(clean_col) > 0).select(TEXT_KEY, clean_col).dropDuplicates([TEXT_KEY])
        scored = self.margins(texts, [TEXT_KEY], clean_col)
        out = keyed.join(scored, TEXT_KEY, "left").withColumn(
            "margin", F.coalesce(F.col("margin"), F.lit(float(self.intercept))))
        return with_prediction(out.drop(TEXT_KEY))

    def clean(self, df: DataFrame, text_col: str = "text", lexicon=None, abbreviations=None,
              key_cols=None) -> DataFrame:
        return clean_for_scoring(df, text_col=text_col, key_cols=key_cols, lexicon=lexicon,
                                 abbreviations=abbreviations, preset=self.keywords)


def deployed_model(model_terms: DataFrame, model_version: int = 2) -> TermModel:
    """The stored model of one version of a ``model_terms`` table."""
    rows = model_terms.filter(F.col("model_version") == model_version)
    intercept = rows.agg(F.first("intercept", ignorenulls=True)).first()[0]
    if intercept is None:
        raise ValueError(f"model version {model_version} has no terms")
    return TermModel(terms=rows.select("term", "idf", "coef"), intercept=float(intercept))


def model_versions(model_terms: DataFrame) -> list[int]:
    return [r[0] for r in model_terms.select("model_version").distinct().orderBy("model_version").collect()]

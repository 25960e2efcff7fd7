"""A learned toxicity scorer: a Spark ML pipeline fitted on labelled texts.

Features are the presence of vocabulary words (runs of letters and digits, lower-cased,
kept only when they occur in at least ``min_df`` training documents, so one-off words
cannot carry the model) plus two style signals of shouting: the share of upper-case
letters and the density of exclamation marks. A multinomial naive Bayes model turns them
into a score; it is fitted in one aggregation pass. The vocabulary is counted in one
distributed pass and capped at ``vocab_size`` words; fitting and scoring are Spark ML
stages, and the fitted pipeline is saved so a scoring job can load it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STYLE = ["upper_share", "excl_density"]


def with_style(df: DataFrame) -> DataFrame:
    """Adds upper_share (upper-case letters / letters) and excl_density (10 x '!' per character);
    a missing text counts as empty."""
    df = df.withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    n = F.greatest(F.length("text"), F.lit(1))
    # Removing runs of other characters is far cheaper than counting single matches.
    letters = F.greatest(F.length(F.regexp_replace("text", r"[^\p{L}]+", "")), F.lit(1))
    upper = F.length(F.regexp_replace("text", r"[^\p{Lu}]+", ""))
    bangs = F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))
    return (df.withColumn("upper_share", upper / letters)
              .withColumn("excl_density", bangs / n * 10))


def tokenizer() -> RegexTokenizer:
    return RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True)


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=["_tf", *STYLE], outputCol="_features")


def with_tokens(df: DataFrame) -> DataFrame:
    """Adds the style columns and ``_tokens``."""
    return tokenizer().transform(with_style(df))


def fit_vocabulary(tokens: DataFrame, min_df: int = 8, vocab_size: int = 1 << 16) -> CountVectorizerModel:
    return CountVectorizer(inputCol="_tokens", outputCol="_tf", minDF=min_df, vocabSize=vocab_size,
                           binary=True).fit(tokens)


def features(vocab: CountVectorizerModel, tokens: DataFrame) -> DataFrame:
    """Adds ``_features`` to rows carrying ``_tokens`` and the style columns."""
    return assembler().transform(vocab.transform(tokens))


def fit_classifier(d: DataFrame, label: str = "label", smoothing: float = 1.0) -> NaiveBayesModel:
    """Fits on ``_features`` (non-negative) and a 0/1 ``label``; rows without a label are left out."""
    d = d.filter(F.col(label).isNotNull()).select("_features", F.col(label).cast("double").alias("label"))
    return NaiveBayes(featuresCol="_features", labelCol="label", modelType="multinomial",
                      smoothing=smoothing).fit(d)


def pipeline(vocab: CountVectorizerModel, classifier: NaiveBayesModel) -> PipelineModel:
    """The whole text-to-score pipeline (apply ``with_style`` before it)."""
    return PipelineModel(stages=[tokenizer(), vocab, assembler(), classifier])


def fit_toxicity_model(labelled: DataFrame, label: str = "toxic") -> PipelineModel:
    """Fits vocabulary and classifier on ``text`` and a 0/1 ``label`` column."""
    toks = with_tokens(labelled.filter(F.col(label).isNotNull())).persist()
    vocab = fit_vocabulary(toks)
    model = pipeline(vocab, fit_classifier(features(vocab, toks), label))
    toks.unpersist()
    return model


def score_texts(model: PipelineModel, docs: DataFrame, key: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """key, score (probability of toxic) and prediction for every row of ``docs``."""
    out = model.transform(with_style(docs.select(key, "text")))
    score = vector_to_array("probability")[1]
    return out.select(key, score.alias("score"), (score >= threshold).cast("int").alias("prediction"))


class ModelScorer:
    """The fitted pipeline as a scorer for the moderation jobs: one local evaluation per
    message (no retries are needed), ``processing_time_ms`` left null."""

    def __init__(self, model: PipelineModel | str, threshold: float = 0.5):
        self.model = PipelineModel.load(model) if isinstance(model, str) else model
        self.threshold = threshold

    def _predict(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_row", F.monotonically_increasing_id())
        scores = score_texts(self.model, keyed.select("_row", "text"), key="_row", threshold=self.threshold)
        return keyed.join(scores.select("_row", "prediction"), "_row").drop("_row")

    def score(self, flagged: DataFrame, max_attempts: int = 3, first_reply: int = 1) -> DataFrame:
        blank = F.col("is_blank")
        d = self._predict(flagged.drop("prediction") if "prediction" in flagged.columns else flagged)
        return (d.withColumn("status", F.when(blank, F.lit("blank")).otherwise(F.lit("ok")))
                 .withColumn("attempts", F.when(blank, F.lit(0)).otherwise(F.lit(1)))
                 .withColumn("prediction", F.when(~blank, F.col("prediction")))
                 .withColumn("processing_time_ms", F.lit(None).cast("double"))
                 .withColumn("error", F.lit(None).cast("string")))

    def call_once(self, df: DataFrame) -> DataFrame:
        return (self._predict(df).withColumn("code", F.lit(200))
                .withColumn("processing_time_ms", F.lit(None).cast("double")))

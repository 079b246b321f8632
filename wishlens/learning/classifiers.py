"""Text classifiers trained on rule-based labels and ratings, to cover reviews that keyword matching misses."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wishlens.functions.terms import mask_terms, lowercase_once
from wishlens.functions.text import words
from wishlens.learning.features import get_distinct_desire_texts
from wishlens.rules import TermRules
from wishlens.scaling.scratch import cached, materialize_with_totals
from wishlens.scaling.sizes import estimate_partitions
from wishlens.sources.models import save_model

HASHED_FEATURES = 2**14

# Estimated size of a training example, excluding its text.
_EXAMPLE_BYTES = 32


def is_holdout(hex_id_col: str) -> Column:
    """Return whether a row is in the holdout set (3/16 of rows), based on its hashed ID."""
    return F.substring(hex_id_col, 1, 1).isin("0", "1", "2")


def train_and_label_themes(
    facts: DataFrame, terms: TermRules, model_dir: str
) -> DataFrame:
    """Train and save a theme classifier on rule-labelled desire texts, then label the holdout and unthemed texts."""
    split = (
        F.when(F.isnull("rule_theme"), "unthemed")
        .when(is_holdout("text_id"), "test")
        .otherwise("train")
    )
    desire_texts = get_distinct_desire_texts(facts).withColumnRenamed(
        "desire_category", "rule_theme"
    )
    texts, totals = materialize_with_totals(
        _add_context_tokens(desire_texts, terms).select(
            "text_id", split.alias("split"), "rule_theme", "tokens"
        ),
        training=F.expr("count_if(split = 'train')"),
        size=_training_bytes(F.col("split") == "train", F.array_join("tokens", " ")),
    )
    inference_df = texts.filter("split != 'train'")
    if not totals["training"]:
        return inference_df.drop("tokens").selectExpr(
            "*", "string(NULL) AS predicted_theme", "double(NULL) AS confidence"
        )
    model = _fit_theme_model(
        _repartition_training_data(
            texts.filter("split = 'train'"), totals["size"], "text_id"
        )
    )
    save_model(facts.sparkSession, model, model_dir)
    return _apply_theme_model(model, inference_df)


def predict_themes(
    model: PipelineModel, reviews: DataFrame, terms: TermRules
) -> DataFrame:
    """Add ``predicted_theme`` and ``confidence`` to new reviews using a saved theme model."""
    return _apply_theme_model(model, _add_context_tokens(reviews, terms))


def train_and_score_negative_reviews(reviews: DataFrame, model_dir: str) -> DataFrame:
    """Train and save a text classifier for one- and two-star reviews, then score the holdout set."""
    rated_reviews, totals = materialize_with_totals(
        reviews.filter("review_text IS NOT NULL AND rating BETWEEN 1 AND 5").select(
            "review_id",
            F.expr("rating <= 2 AS is_negative"),
            "review_text",
            is_holdout("review_id").alias("held_out"),
        ),
        training=F.expr("count_if(NOT held_out)"),
        size=_training_bytes(~F.col("held_out"), F.col("review_text")),
    )
    holdout_df = rated_reviews.filter("held_out")
    if not totals["training"]:
        return holdout_df.select("review_id", "is_negative", F.lit(0.5).alias("score"))
    train_df = _repartition_training_data(
        rated_reviews.filter("NOT held_out"), totals["size"], "review_id"
    )
    examples = _add_word_tokens(train_df).withColumn(
        "label", F.expr("double(is_negative)")
    )
    model = PipelineModel(_fit_logistic_regression(examples, penalty=0.1))
    save_model(reviews.sparkSession, model, model_dir)
    return score_negative_reviews(model, holdout_df).select(
        "review_id", "is_negative", "score"
    )


def score_negative_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a review is negative, using a saved model."""
    predictions = model.transform(_add_word_tokens(reviews))
    return predictions.select(
        *reviews.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def _add_word_tokens(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("tokens", words(F.expr("coalesce(review_text, '')")))


def _add_context_tokens(reviews: DataFrame, terms: TermRules) -> DataFrame:
    """Tokenize with theme terms masked, so the model learns their context instead of memorizing the rules."""
    texts = reviews.withColumn(
        "_text", lowercase_once(F.expr("coalesce(review_text, '')"))
    )
    return texts.withColumn(
        "tokens", words(mask_terms("_text", terms.all_theme_terms))
    ).drop("_text")


def _training_bytes(is_training: Column, text: Column) -> Column:
    return F.sum(F.when(is_training, F.octet_length(text) + _EXAMPLE_BYTES))


def _repartition_training_data(
    train_df: DataFrame, size_bytes: int, unique_key: str
) -> DataFrame:
    """Repartition to bound partition size, since each partition is cached as one block and read on every iteration."""
    num_partitions = estimate_partitions(train_df.sparkSession, size_bytes)
    return (
        train_df.repartition(num_partitions, unique_key)
        if num_partitions > 1
        else train_df
    )


def _fit_logistic_regression(examples: DataFrame, penalty: float) -> list[Transformer]:
    """Fit a logistic regression of ``label`` on binary hashed ``tokens`` and return the pipeline stages."""
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    with cached(hashing_tf.transform(examples).select("features", "label")) as vectors:
        return [hashing_tf, LogisticRegression(regParam=penalty, tol=1e-4).fit(vectors)]


def _fit_theme_model(train_df: DataFrame) -> PipelineModel:
    indexer = StringIndexer(
        inputCol="rule_theme", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_theme", labels=indexer.labels
    )
    return PipelineModel(
        [
            *_fit_logistic_regression(indexer.transform(train_df), penalty=0.05),
            label_converter,
        ]
    )


def _apply_theme_model(model: PipelineModel, tokenized: DataFrame) -> DataFrame:
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(tokenized).select(
        *tokenized.drop("tokens").columns, "predicted_theme", confidence
    )

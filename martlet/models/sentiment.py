"""Sentiment classification of review titles, using naive Bayes over word and symbol tokens."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.commerce import SENTIMENTS, has_text, review_sentiment
from martlet.functions.time import midnight
from martlet.models.linear import with_prior

TITLE = "review_comment_title"

# Matches a word, or a single symbol such as an emoji.
TOKEN = r"[\p{L}\p{M}\p{N}]+|\p{S}"

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**15


def train_review_sentiment(reviews: DataFrame, cutoff: date) -> PipelineModel:
    """Train a classifier on titled reviews created before `cutoff`, labelled by review score."""
    label = (
        F.array_position(F.lit(list(SENTIMENTS)), review_sentiment("review_score")) - 1
    )
    training_df = (
        reviews.filter(
            has_text(TITLE) & (F.col("review_creation_ts") < midnight(cutoff))
        )
        .filter(F.col("review_score").isNotNull())
        .select(TITLE, label.cast("double").alias("label"))
    )
    stages = [
        RegexTokenizer(inputCol=TITLE, outputCol="tokens", pattern=TOKEN, gaps=False),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01, weightCol="weight"),
    ]
    return Pipeline(stages=stages).fit(
        with_prior(training_df, len(SENTIMENTS)).fillna("")
    )


def predict_review_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Return each titled review's predicted sentiment and, if scored, its actual sentiment."""
    predicted = F.get(F.lit(list(SENTIMENTS)), F.col("prediction").cast("int"))
    return model.transform(reviews.filter(has_text(TITLE))).select(
        "review_id",
        "order_id",
        TITLE,
        review_sentiment("review_score").alias("actual_sentiment"),
        predicted.alias("predicted_sentiment"),
    )

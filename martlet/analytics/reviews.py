"""Review sentiment trends and review scores by delivery lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.commerce import NEGATIVE, SENTIMENTS, has_text, review_sentiment
from martlet.functions.measures import ratio, zero_fill
from martlet.functions.time import elapsed_hours, month_start
from martlet.operators.percentiles import MEDIAN, agg_with_percentiles
from martlet.reports.delivery import lateness_band, lateness_bands


def review_score_by_lateness(cohort: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return order count, average score and negative review rate for all six lateness bands."""
    order_scores = reviews.groupBy("order_id").agg(
        F.count("review_score").alias("reviews"),
        F.sum("review_score").alias("points"),
        F.count_if(review_sentiment("review_score") == NEGATIVE).alias("negative"),
    )
    band_totals = (
        cohort.join(order_scores, "order_id", "left")
        .groupBy(lateness_band().alias("band"))
        .agg(
            F.count("*").alias("orders"),
            *(F.sum(name).alias(name) for name in ("reviews", "points", "negative")),
        )
    )
    return (
        lateness_bands(cohort.sparkSession)
        .join(band_totals, "band", "left")
        .select(
            "band",
            zero_fill("orders").alias("orders"),
            zero_fill("reviews").alias("reviews"),
            ratio("points", band_totals.reviews).alias("avg_score"),
            ratio("negative", band_totals.reviews).alias("negative_rate"),
        )
    )


def review_sentiment_trend(reviews: DataFrame) -> DataFrame:
    """Return sentiment counts, title usage and median response time per review creation month."""
    creation_ts = F.col("review_creation_ts")
    answer_ts = F.col("review_answer_ts")
    dated_reviews = reviews.filter(creation_ts.isNotNull()).withColumns(
        {
            "month": month_start(creation_ts),
            "hours": elapsed_hours(creation_ts, answer_ts),
        }
    )
    sentiment = review_sentiment("review_score")
    return agg_with_percentiles(
        dated_reviews,
        ["month"],
        {"median_hours_to_response": ("hours", MEDIAN)},
        F.count("*").alias("reviews"),
        *(F.count_if(sentiment == label).alias(label) for label in SENTIMENTS),
        F.count_if(has_text("review_comment_title")).alias("titled"),
        F.count_if(answer_ts.isNull()).alias("unanswered"),
    )

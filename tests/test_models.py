"""Evaluate models on holdout data after their cutoff and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from martlet.functions.time import midnight
from martlet.marts.dimensions import dim_products
from martlet.marts.facts import with_payments
from martlet.marts.selections import PERSON, deliveries, purchases
from martlet.models import (
    delivery,
    demand,
    evaluation,
    queries,
    retention,
    segments,
    sentiment,
)
from martlet.models.queries import CAMPAIGN_START, FORECAST_START, TRAINING_CUTOFF
from martlet.models.recommendations import SHRINKAGE, recommend_products
from martlet.operators.frames import literal_rows
from martlet.schemas import DELIVERY_TS, PURCHASE_TS
from martlet.sources.scratch import materialize
from tests.support.compare import assert_matches_sql, collect_by_key, rows_of
from tests.support.tables import make_input_df

DAILY_UNITS_SCHEMA = "category_group string, day date, units long"
PREDICTION_COLUMNS = {
    "late_delivery_model": "late_probability",
    "delivery_time_model": "predicted_days",
    "review_sentiment_model": "predicted_sentiment",
    "repeat_purchase_model": "repeat_probability",
    "customer_segments": "segment",
}


def as_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores, labels):
    positive = scores[labels].to_numpy()
    negative = scores[~labels].to_numpy()
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def after(cutoff, timestamp, df, **overrides):
    """Apply column overrides to rows whose `timestamp` is at or after the cutoff."""
    is_future = timestamp >= midnight(cutoff)
    return df.withColumns(
        {
            name: F.when(is_future, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


@pytest.mark.parametrize(("query", "prediction"), PREDICTION_COLUMNS.items())
def test_scores_all_eligible_rows_including_edge_cases(spark, odd, query, prediction):
    result = getattr(queries, query)(spark, odd.folder).toArrow()
    assert result[prediction].to_pandas().notna().all()
    assert_matches_sql(result.drop_columns(prediction), odd.folder, f"{query}_cases")


def test_metrics_exclude_unlabelled_rows(spark):
    rows = [(0.9, 1.0), (0.6, 0.0), (0.4, 1.0), (0.1, 0.0), (0.5, None)]
    scored = literal_rows(spark, rows, "guess double, truth double")
    assert evaluation.probability_metrics(scored, "guess", "truth") == pytest.approx(
        {"cases": 4, "mean_probability": 0.5, "true_rate": 0.5, "area_under_roc": 0.75}
    )
    assert evaluation.error_metrics(scored, "guess", "truth") == pytest.approx(
        {"cases": 4, "mean_absolute_error": 0.35, "bias": 0}
    )
    classified = scored.withColumn("guess", F.round("guess"))
    assert evaluation.label_metrics(classified, "guess", "truth") == {
        "cases": 4,
        "accuracy": 0.5,
    }
    assert (
        evaluation.probability_metrics(scored.where("truth IS NULL"), "guess", "truth")
        == {}
    )


class TestDelivery:
    def test_late_orders_rank_above_on_time_orders(self, spark, sample):
        scored = as_pandas(queries.late_delivery_model(spark, sample.folder))
        labelled = scored.dropna()
        assert scored.late_probability.between(0, 1).all()
        assert (
            area_under_roc(labelled.late_probability, labelled.was_late.astype(bool))
            > 0.65
        )

    def test_predicted_days_beat_median_baseline(self, spark, sample):
        labelled = as_pandas(queries.delivery_time_model(spark, sample.folder)).dropna()
        train_df = deliveries(sample.orders).where(
            F.col(DELIVERY_TS) < midnight(TRAINING_CUTOFF)
        )
        median = train_df.agg(F.median("days_to_delivery")).first()[0]
        mae = (labelled.predicted_days - labelled.actual_days).abs().mean()
        assert mae < 0.85 * (median - labelled.actual_days).abs().mean()

    def test_saved_model_scores_all_orders_without_data_leakage(
        self, spark, odd, tmp_path
    ):
        tables = (odd.orders, odd.customers, odd.items, odd.products, odd.sellers)
        parcels = materialize(delivery.order_parcels(*tables))
        altered = after(
            TRAINING_CUTOFF,
            F.greatest(PURCHASE_TS, DELIVERY_TS),
            parcels,
            actual_days=500.0,
        )
        model = delivery.train_delivery_time(parcels, TRAINING_CUTOFF)
        delivery.train_delivery_time(altered, TRAINING_CUTOFF).save(f"{tmp_path}/model")
        reloaded = delivery.DeliveryModel.load(spark, f"{tmp_path}/model")

        expected = collect_by_key(
            delivery.predict_delivery_time(model, parcels), "order_id", "predicted_days"
        )
        actual = collect_by_key(
            delivery.predict_delivery_time(reloaded, altered),
            "order_id",
            "predicted_days",
        )
        assert len(expected) == odd.orders.count() and min(expected.values()) >= 0
        assert actual == pytest.approx(expected)

    def test_training_without_late_orders_gives_near_zero_probabilities(self, small):
        tables = (
            small.orders,
            small.customers,
            small.items,
            small.products,
            small.sellers,
        )
        parcels = materialize(delivery.order_parcels(*tables))
        model = delivery.train_late_delivery(parcels, date(2020, 2, 1))
        scored = as_pandas(delivery.predict_late_delivery(model, parcels))
        assert sorted(scored.order_id) == ["o1", "o2", "o4", "o5"]
        assert scored.late_probability.max() < 0.01


class TestRepeatPurchase:
    def test_probabilities_meet_auc_and_calibration_thresholds(self, spark, sample):
        scored = as_pandas(queries.repeat_purchase_model(spark, sample.folder))
        assert area_under_roc(scored.repeat_probability, scored.bought_again) > 0.75
        assert 0.5 < scored.repeat_probability.mean() / scored.bought_again.mean() < 2

    def test_purchases_after_cutoff_do_not_affect_probabilities(self, odd):
        def train_and_predict(history):
            model = retention.train_repeat_purchase(history, CAMPAIGN_START)
            scored = retention.predict_repeat_purchase(model, history, CAMPAIGN_START)
            return collect_by_key(scored, PERSON, "repeat_probability")

        all_purchases = materialize(
            purchases(with_payments(odd.orders, odd.payments), odd.customers)
        )
        past_purchases = all_purchases.where(
            F.col(PURCHASE_TS) < midnight(CAMPAIGN_START)
        )
        assert train_and_predict(all_purchases) == pytest.approx(
            train_and_predict(past_purchases)
        )


def test_saved_sentiment_model_beats_majority_baseline_and_ignores_case(
    spark, sample, tmp_path
):
    path = f"{tmp_path}/model"
    labelled = as_pandas(
        queries.review_sentiment_model(spark, sample.folder, output=path)
    ).dropna()
    baseline = labelled.actual_sentiment.value_counts(normalize=True).max()
    assert (
        labelled.predicted_sentiment == labelled.actual_sentiment
    ).mean() > baseline + 0.1

    # The titles are synthetic test data.
    titles = {
        "superb": "positive",
        "let me down": "negative",
        "LET ME DOWN": "negative",
    }
    reviews = make_input_df(
        spark, "raw_order_reviews", *(("r", "o", None, title) for title in titles)
    )
    predictions = sentiment.predict_review_sentiment(PipelineModel.load(path), reviews)
    assert collect_by_key(predictions, sentiment.TITLE, "predicted_sentiment") == titles


def test_segments_are_compact_and_reproduced_by_saved_model(spark, sample, tmp_path):
    result = queries.customer_segments(spark, sample.folder, output=f"{tmp_path}/model")
    customers = as_pandas(result)
    log_features = np.log1p(
        customers[list(segments.MEASURES)].astype(float).clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled.groupby(customers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        < 0.4 * (scaled.to_numpy() ** 2).sum()
    )
    reloaded = PipelineModel.load(f"{tmp_path}/model")
    assert rows_of(
        segments.assign_segments(reloaded, result.drop("segment"))
    ) == rows_of(result)


def test_one_segment_per_customer_when_fewer_customers_than_segments(spark, small):
    assert rows_of(queries.customer_segments(spark, small.folder), "segment") == [
        (0,),
        (1,),
        (2,),
    ]


class TestRecommendations:
    @staticmethod
    def bought(raw, condition):
        lines = (
            purchases(raw.orders, raw.customers)
            .where(condition)
            .join(raw.items, "order_id")
        )
        return rows_of(
            lines.where("product_id IS NOT NULL"), PERSON, "order_id", "product_id"
        )

    @staticmethod
    def products_by(key_index, lines):
        products = defaultdict(set)
        for line in lines:
            products[line[key_index]].add(line[2])
        return products

    @pytest.mark.parametrize(
        ("inputs", "short_history"), [("small", 1), ("odd", 5), ("odd", 999)]
    )
    def test_matches_brute_force_scoring(self, request, inputs, short_history):
        raw = request.getfixturevalue(inputs)
        lines = self.bought(raw, "true")
        purchased = self.products_by(0, lines)
        baskets = self.products_by(1, lines)
        buyer_counts = Counter(
            product for products in purchased.values() for product in products
        )

        def get_anchor(products):
            return max(products, key=lambda product: (buyer_counts[product], product))

        pair_counts = Counter(
            frozenset({get_anchor(b), other}) for b in baskets.values() for other in b
        )
        expected = []
        for customer, products in purchased.items():
            anchor = get_anchor(products)
            scores = {
                product: max(
                    pair_counts[frozenset({anchor, product})]
                    / (buyer_counts[anchor] + SHRINKAGE),
                    buyer_counts[product] / buyer_counts.total(),
                )
                for product in sorted(buyer_counts.keys() - products)
            }
            top_products = sorted(scores.items(), key=lambda entry: -entry[1])[:10]
            expected += [
                (customer, rank, *entry) for rank, entry in enumerate(top_products, 1)
            ]

        history = purchases(raw.orders, raw.customers)
        recommendations = recommend_products(
            history, raw.items, short_history=short_history
        )
        assert rows_of(recommendations) == sorted(expected)

    def test_hit_rate_beats_popularity_baseline(self, spark, sample):
        is_past = F.col(PURCHASE_TS) < midnight(TRAINING_CUTOFF)
        train, holdout = (
            self.products_by(0, self.bought(sample, c)) for c in (is_past, ~is_past)
        )
        buyer_counts = Counter(
            product for products in train.values() for product in products
        )
        ranking = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            c: [item for item in ranking if item not in train[c]][:10] for c in train
        }
        recommendations = self.products_by(
            0, rows_of(queries.product_recommendations(spark, sample.folder))
        )

        def count_hits(recommended):
            return sum(
                not holdout[customer].isdisjoint(recommended[customer])
                for customer in train
            )

        assert count_hits(recommendations) > 1.2 * count_hits(baseline)


class TestDemand:
    def test_forecast_beats_seasonal_naive_baseline(self, spark, sample):
        catalog = dim_products(sample.products, sample.category_map)
        daily = rows_of(demand.daily_units(sample.orders, sample.items, catalog))
        last_week = {
            (group, day.weekday()): units
            for group, day, units in daily
            if 0 < (FORECAST_START - day).days <= 7
        }
        rows = rows_of(queries.demand_forecast(spark, sample.folder))
        assert len(rows) == 28 * len(
            {group for group, day, _ in daily if day < FORECAST_START}
        )
        assert sum(abs(forecast - actual) for *_, forecast, actual in rows) < sum(
            abs(last_week.get((group, day.weekday()), 0) - actual)
            for group, day, _, actual in rows
        )

    def test_forecast_fits_trend_and_weekly_seasonality_but_ignores_spike(self, spark):
        data = []
        for offset in range(-300, 28):
            day = FORECAST_START + timedelta(offset)
            units = 20_000 + 30 * offset
            units *= 6 if offset == -10 else 1
            office_units = units // 3 if day.weekday() > 4 else units
            data += [("food", day, units), ("office", day, office_units)]
        daily = literal_rows(spark, data, DAILY_UNITS_SCHEMA)
        rows = rows_of(demand.forecast_demand(daily, FORECAST_START))
        assert [row[2] for row in rows] == pytest.approx(
            [row[3] for row in rows], rel=0.02
        )

    @pytest.mark.parametrize(("days_ago", "expected"), [(1, 3), (400, 3)])
    def test_forecast_handles_single_day_of_history(self, spark, days_ago, expected):
        data = [
            ("old", FORECAST_START - timedelta(days_ago), 3),
            ("new", FORECAST_START, 99),
        ]
        daily = literal_rows(spark, data, DAILY_UNITS_SCHEMA)
        forecast = demand.forecast_demand(daily, FORECAST_START, days=1)
        assert rows_of(forecast) == [
            ("old", FORECAST_START, pytest.approx(expected), 0)
        ]

    def test_forecast_uses_prior_year_sales(self, spark):
        days = [FORECAST_START - timedelta(days_ago) for days_ago in range(4, 800)]
        data = [("gifts", day, 1500 if day.month == 12 else 1000) for day in days]
        data += [("retired", day, 10) for day in days[365:]]
        daily = literal_rows(spark, data, DAILY_UNITS_SCHEMA)
        forecast = demand.forecast_demand(daily, days[0] + timedelta(1), days=1)
        [(_, _, gifts, _), (_, _, retired, _)] = rows_of(forecast)
        assert gifts == pytest.approx(1500, rel=0.05) and 0 < retired < 10

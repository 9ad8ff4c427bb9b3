from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martlet.functions import commerce, geo, measures, time


def moment(text):
    return F.lit(text).cast("timestamp_ntz")


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_durations_ignore_daylight_saving_time(evaluate):
    pre_dst_ts = moment("2023-03-12 01:00")
    dst_gap_ts = moment("2023-03-12 02:30")
    assert evaluate(
        time.elapsed_hours(pre_dst_ts, dst_gap_ts),
        time.elapsed_days(moment("2023-03-13 01:00"), pre_dst_ts),
        pre_dst_ts + time.days(7),
    ) == [1.5, -1.0, datetime(2023, 3, 19, 1)]


def test_timestamp_truncation_uses_wall_clock_time(evaluate):
    assert evaluate(
        time.hour_start(moment("2023-03-12 02:59:59.999999")),
        time.hour_start(moment("2023-03-12 05:10")),
        time.month_start(moment("2023-03-31 23:59:59")),
    ) == [datetime(2023, 3, 12, 2), datetime(2023, 3, 12, 5), date(2023, 3, 1)]


def test_on_time_is_null_until_delivery_and_false_without_estimate(evaluate):
    noon = moment("2020-01-11 12:00")
    midnight = moment("2020-01-11")
    null_ts = moment(None)
    pairs = [
        (midnight, midnight),
        (noon, midnight),
        (noon, null_ts),
        (null_ts, midnight),
    ]
    assert evaluate(*(commerce.on_time_flag(*pair) for pair in pairs)) == [
        True,
        False,
        False,
        None,
    ]


def test_surrogate_key_with_null_component_is_null(evaluate):
    keys = [commerce.surrogate_key(F.lit("o1"), F.lit(part)) for part in (2, None)]
    assert evaluate(*keys) == ["o1-2", None]


def test_volume_is_exact_beyond_int32_and_null_on_int64_overflow(evaluate):
    int_max = 2**31 - 1
    dimensions = [
        (2000, 2000, 2000),
        (int_max, int_max, 3),
        (int_max, int_max, 0),
        (1, None, 1),
    ]
    volumes = [commerce.product_volume(*map(F.lit, dims)) for dims in dimensions]
    assert evaluate(*volumes) == [8_000_000_000, None, 0, None]


def test_out_of_range_scores_map_to_nearest_sentiment(evaluate):
    labels = [
        commerce.review_sentiment(F.lit(score)) for score in (0, 2, 3, 4, 10, None)
    ]
    assert evaluate(*labels) == [
        "negative",
        "negative",
        "neutral",
        "positive",
        "positive",
        None,
    ]


def test_rounds_half_to_even(evaluate):
    quotients = [(1300, 16), (1500, 16), (8765, 100), (1, 0)]
    rounded = [
        measures.round_half_even(*map(F.lit, quotient)) for quotient in quotients
    ]
    assert evaluate(*rounded) == [81.2, 93.8, 87.6, None]


def test_bucket_upper_bounds_are_inclusive(evaluate):
    values = (-1.0, 0.0, 0.1, 3.0, 3.1, 30.0, 30.1, None)
    buckets = [measures.bucketize(F.lit(value), (0, 3, 7, 14, 30)) for value in values]
    assert evaluate(*buckets) == [1, 1, 2, 2, 3, 5, 6, None]


def test_great_circle_distance_handles_antimeridian_and_antipodes(evaluate):
    point_pairs = [
        (10, 20, 10, 20),
        (0, 179.5, 0, -179.5),
        (23.25, 1.5, -23.25, -178.5),
    ]
    distances = [geo.great_circle_km(*map(F.lit, pair)) for pair in point_pairs]
    assert evaluate(*distances) == pytest.approx([0, 111.195, 20015.087], abs=1e-3)

"""Tests for the planning models on held-out data and with insufficient training history."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketledger.models import cancellation_risk
from marketledger.operators.order_feed import current_orders
from marketledger.plans import training
from marketledger.queries import models
from marketledger.sources.inputs import Inputs, Selection
from tests.builders import DAY, MARKETPLACES, asin_row, country_row, day, sighting
from tests.results import assert_results_equal, rows


def area_under_roc(scored):
    negatives = sorted(probability for canceled, probability in scored if not canceled)
    ranks = [
        bisect_left(negatives, p) + bisect_right(negatives, p)
        for canceled, p in scored
        if canceled
    ]
    return mean(ranks) / 2 / len(negatives)


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, data_dir, warehouse):
    forecast_df = training.backtest_demand_forecast(Inputs(spark, data_dir), warehouse)
    outcomes = rows(forecast_df, "actual_units", "forecast_units", "baseline_units")

    model_sse = sum((actual - forecast) ** 2 for actual, forecast, _ in outcomes)
    baseline_sse = sum((actual - baseline) ** 2 for actual, _, baseline in outcomes)
    zero_sse = sum(actual**2 for actual, _, _ in outcomes)
    assert model_sse <= 0.85 * baseline_sse and model_sse < zero_sse
    assert all(0 <= forecast < math.inf for _, forecast, _ in outcomes)
    (metrics,) = rows(warehouse.table("demand_forecast_errors").read())
    assert metrics[:4] == pytest.approx(
        (len(outcomes), model_sse, baseline_sse, zero_sse)
    )


def test_holdout_week_does_not_leak_into_forecast(spark, inputs):
    rng = random.Random(3)
    units = {
        (n, asin): rng.randint(0, 9) for n in range(24) for asin in ("P1", "P2", "P3")
    }
    history = [
        asin_row(f"r{n}", 1, asin, sold, snapshot_date=day(n))
        for (n, asin), sold in units.items()
    ]
    inputs.add(
        "asin_daily_history", *history, history[0], asin_row("r0", 1, "unsold", 0)
    )
    before = rows(models.demand_forecast(spark, inputs.folder))
    restated = [
        asin_row("again", 2, asin, 999, snapshot_date=day(17)) for asin in ("P1", "new")
    ]
    inputs.add("asin_daily_history", *restated)

    after = rows(models.demand_forecast(spark, inputs.folder))

    assert len(before) == 4 * 7
    assert [row[3:6] for row in before[:7]] == [
        (day(n), units[n, "P1"], units[n - 7, "P1"]) for n in range(17, 24)
    ]
    assert after[0][4] == 999
    assert [row[6] for row in after] == [row[6] for row in before]


def test_forecast_trains_on_full_sales_history(spark, inputs):
    rng = random.Random(5)
    history = [
        asin_row("a", 1, units=rng.randint(0, 9), snapshot_date=day(n))
        for n in range(120)
    ]
    inputs.add("asin_daily_history", *history)
    before = rows(models.next_week_demand(spark, inputs.folder))

    inputs.add("asin_daily_history", asin_row("b", 2, units=99, snapshot_date=day(10)))

    assert rows(models.next_week_demand(spark, inputs.folder)) != before


def test_forecast_falls_back_to_mean_with_insufficient_history(spark, inputs):
    sales = [asin_row("a", 1, units=3), asin_row("b", 1, units=5, snapshot_date=day(1))]
    inputs.add("asin_daily_history", *sales)

    forecast_df = models.next_week_demand(spark, inputs.folder)

    assert rows(forecast_df, "snapshot_date", "forecast_units") == [
        (day(n), 4) for n in range(2, 9)
    ]
    assert rows(models.demand_forecast(spark, inputs.folder)) == []


def test_cancellation_risk_meets_auc_and_calibration_targets_and_reloads(
    spark, data_dir, warehouse
):
    inputs = Inputs(spark, data_dir)
    result_df = training.train_cancellation_risk(
        inputs, warehouse, models.TRAINING_CUTOFF
    )
    scored = rows(result_df, "is_canceled", "cancel_probability")

    assert area_under_roc(scored) >= 0.68
    assert abs(mean(probability - canceled for canceled, probability in scored)) <= 0.03
    metrics = warehouse.table("cancellation_risk_quality").read().first()
    assert metrics.area_under_roc == pytest.approx(area_under_roc(scored))

    holdout_df = current_orders(inputs.read("order_feed")).join(
        result_df, "amazon_order_id", "left_semi"
    )
    unlabelled_df = holdout_df.drop(
        "order_status", "is_canceled", "is_valid", "updated_at", "received_at"
    )
    loaded_model = training.load_cancellation_risk(warehouse)
    rescored_df = cancellation_risk.score(
        loaded_model, unlabelled_df.drop("seq"), inputs.marketplaces
    )
    assert_results_equal(
        rescored_df.select("amazon_order_id", "cancel_probability"),
        result_df.drop("is_canceled"),
    )
    recent_days_filter = Selection(
        first_day=models.TRAINING_CUTOFF.date() + timedelta(days=1)
    )
    recent_scores = rows(
        training.score_cancellation_risk(inputs, warehouse, recent_days_filter)
    )
    assert recent_scores and {(row[0], row[-1]) for row in recent_scores} < set(
        rows(result_df.drop("is_canceled"))
    )


@pytest.mark.parametrize("known_orders", [0, 20])
def test_scores_unseen_categories_when_trained_without_cancellations(
    inputs, known_orders
):
    known = [sighting(f"O{n}", payment_method="Card") for n in range(known_orders)]
    unseen = [sighting("new", payment_method="Barter", scope="FE"), sighting("null")]
    orders_df = current_orders(inputs.add("order_feed", *known, *unseen))

    model = cancellation_risk.train(
        orders_df.filter("payment_method = 'Card'"), MARKETPLACES
    )

    scored = rows(
        cancellation_risk.score(model, orders_df, MARKETPLACES), "cancel_probability"
    )
    assert len(scored) == known_orders + 2
    assert all(0 < probability < 1 for (probability,) in scored)


def test_scores_orders_in_session_with_observed_metrics(spark, inputs):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    orders_df = current_orders(
        inputs.add("order_feed", sighting("A"), sighting("B", "Canceled"))
    )

    model = cancellation_risk.train(orders_df, MARKETPLACES)

    scored = rows(
        cancellation_risk.score(model, orders_df, MARKETPLACES), "cancel_probability"
    )
    assert [probability for (probability,) in scored] == pytest.approx([0.5, 0.5])


def add_accounts(inputs, weeks):
    """Add one week of daily order counts per account, starting on a Monday."""
    history = [
        country_row(
            f"{seller_id}/{n}",
            1,
            orders_count=count,
            seller_id=seller_id,
            snapshot_date=day(n),
        )
        for seller_id, week in enumerate(weeks)
        for n, count in enumerate(week, start=-DAY.weekday())
    ]
    inputs.add(
        "daily_agg_history", *history, *history[:7], country_row("total", 1, "EU")
    )


def test_accounts_are_assigned_to_nearest_stored_centroid(inputs, warehouse):
    rng = random.Random(4)
    weekly_patterns = [[30] * 5 + [5, 5], [10] * 5 + [40, 40], [60] + [12] * 6]
    weeks = [
        [count + rng.randint(0, 6) for count in weekly_patterns[n % 3]]
        for n in range(30)
    ]
    add_accounts(inputs, [*weeks, [7] * 7])

    assignments = rows(training.cluster_weekday_demand(inputs, warehouse))

    centroids = dict(
        rows(warehouse.table("weekday_profiles").read(), "cluster_no", "mean_profile")
    )
    profiles = [[count / sum(week) for count in week] for week in weeks]
    assert len(assignments) == 30 and set(centroids) == {0, 1, 2}
    for seller_id, _, orders_total, weekend_share, cluster, distance in assignments:
        profile, cluster_profiles = profiles[seller_id], profiles[seller_id % 3 :: 3]
        assert orders_total == sum(weeks[seller_id])
        assert weekend_share == pytest.approx(sum(profile[5:]))
        assert centroids[cluster] == pytest.approx(
            [mean(shares) for shares in zip(*cluster_profiles)]
        )
        assert distance == pytest.approx(
            min(math.dist(profile, centroid) for centroid in centroids.values())
        )


@pytest.mark.parametrize(
    "weeks, clusters", [([[1] * 7], 0), ([[10] * 7, [20] * 7, [50] + [0] * 6], 2)]
)
def test_cluster_count_does_not_exceed_distinct_profiles(
    spark, inputs, weeks, clusters
):
    add_accounts(inputs, weeks)

    assignments = rows(
        models.weekday_demand_clusters(spark, inputs.folder), "cluster_no", "distance"
    )

    assert len({cluster for cluster, _ in assignments}) == clusters
    assert all(distance == pytest.approx(0) for _, distance in assignments)

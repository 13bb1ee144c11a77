"""Test that models beat simple baselines on held-out orders, avoid data leakage, and handle dirty data."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.dirty_shop import generate_dirty_tables
from tests.support import create_df, run_ahead, run_sql, write_shop_tables
from tillworks.crosscheck import prepend_views
from tillworks.learning import queries
from tillworks.learning.fitting import fit_predict_probability
from tillworks.learning.forecasts import build_demand_forecast
from tillworks.learning.risks import score_repeat_purchase_probability

PURCHASES_SQL = """SELECT DISTINCT customer_id, product_id, order_date < '2025-09-01' AS is_early
    FROM current_lines JOIN current_orders USING (order_id)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL"""

# Model name -> (key columns, prediction column, valid range, SQL for the expected keys).
MODELS = {
    "recommend_products": (["customer_id", "rank_no"], "score", (0, 1), None),
    "segment_customers": (
        ["customer_id"],
        "segment",
        (0, 4),
        "SELECT DISTINCT customer_id FROM current_orders WHERE customer_id NOTNULL AND order_date <= '2025-11-09'",
    ),
    "predict_cancellation": (
        ["order_id"],
        "probability",
        (0, 1),
        "SELECT order_id FROM current_orders WHERE order_date >= '2025-09-01'",
    ),
    "predict_repeat_purchase": (
        ["customer_id"],
        "probability",
        (0, 1),
        "SELECT DISTINCT customer_id FROM current_orders WHERE customer_id NOTNULL AND order_date < '2025-08-01'",
    ),
    "predict_delivery_days": (
        ["shipment_id"],
        "predicted_days",
        (0, 70),
        """SELECT shipment_id FROM current_shipments JOIN current_orders USING (order_id)
        WHERE order_date >= '2025-09-01' AND delivery_date - order_date BETWEEN 0 AND 60""",
    ),
    "forecast_category_demand": (
        ["category", "calendar_date"],
        "forecast_units",
        (0, 2**40),
        None,
    ),
}


def select(shop: str, sql: str) -> pd.DataFrame:
    return run_sql(shop, prepend_views(sql)).to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 200
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def split_purchases_at_cutoff(
    shop: str,
) -> tuple[dict[str, set[str]], dict[str, set[str]]]:
    """Split each customer's purchased products into training (before the cutoff) and holdout (on or after) sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_early in select(shop, PURCHASES_SQL).itertuples(
        index=False
    ):
        (train if is_early else holdout)[customer].add(product)
    return train, holdout


def collect_recommendations(spark, shop: str) -> dict[str, list[str]]:
    recs_df = (
        queries.recommend_products(spark, shop)
        .toArrow()
        .to_pandas()
        .sort_values("rank_no")
    )
    by_customer = recs_df.groupby("customer_id")
    assert (recs_df["rank_no"] == by_customer.cumcount() + 1).all()
    assert not (by_customer["score"].diff() > 0).any()
    return by_customer["product_id"].agg(list).to_dict()


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_shop):
    train, holdout = split_purchases_at_cutoff(large_shop)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_recs = {
        customer: list(
            islice(
                (product for product in best_sellers if product not in purchased), 10
            )
        )
        for customer, purchased in train.items()
    }

    def count_hits(recs_by_customer: dict[str, list[str]]) -> int:
        return sum(
            not (holdout[customer] - train[customer]).isdisjoint(recs)
            for customer, recs in recs_by_customer.items()
        )

    assert count_hits(collect_recommendations(spark, large_shop)) > count_hits(
        baseline_recs
    )


@pytest.mark.parametrize("shop", ["sample_shop", "dirty_shop"])
def test_recommends_up_to_ten_unpurchased_products_per_customer(request, spark, shop):
    train, _ = split_purchases_at_cutoff(request.getfixturevalue(shop))
    sold_products = set().union(*train.values())

    recs_by_customer = collect_recommendations(spark, request.getfixturevalue(shop))

    assert recs_by_customer and recs_by_customer.keys() <= train.keys()
    for customer, purchased in train.items():
        recs = recs_by_customer.get(customer, [])
        assert set(recs) <= sold_products - purchased
        assert len(recs) == len(set(recs)) == min(10, len(sold_products - purchased))


def test_segments_are_compact(spark, large_shop):
    customers = queries.segment_customers(spark, large_shop).toArrow().to_pandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers["segment"]).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids["spend"].is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == customers["segment"]).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), customers["segment"]].sum()
        <= 0.45 * (points**2).to_numpy().sum()
    )


def test_cancellation_model_meets_auc_threshold(spark, large_shop):
    orders = queries.predict_cancellation(spark, large_shop).toArrow().to_pandas()

    assert compute_roc_auc(orders["is_canceled"], orders["probability"]) >= 0.66


def test_repeat_purchase_model_meets_auc_threshold(spark, large_shop):
    customers = queries.predict_repeat_purchase(spark, large_shop).toArrow().to_pandas()
    repeat_sql = "SELECT customer_id FROM current_orders WHERE order_date BETWEEN '2025-08-01' AND '2025-10-29'"

    has_reordered = customers["customer_id"].isin(
        select(large_shop, repeat_sql)["customer_id"]
    )
    assert (customers["ordered_again"] == has_reordered).all()
    assert compute_roc_auc(has_reordered, customers["probability"]) >= 0.72


def test_delivery_predictions_beat_global_mean_baseline(spark, large_shop):
    shipments = queries.predict_delivery_days(spark, large_shop).toArrow().to_pandas()
    train_sql = """SELECT delivery_date - order_date AS days FROM current_shipments JOIN current_orders USING (order_id)
        WHERE order_date < '2025-09-01' AND days BETWEEN 0 AND 60"""

    baseline_mae = (
        (shipments["actual_days"] - select(large_shop, train_sql)["days"].mean())
        .abs()
        .mean()
    )
    assert (
        shipments["actual_days"] - shipments["predicted_days"]
    ).abs().mean() <= 0.75 * baseline_mae


def test_demand_forecast_beats_recent_mean_baseline(spark, large_shop):
    forecast = queries.forecast_category_demand(spark, large_shop).toArrow().to_pandas()
    sales = select(
        large_shop,
        """SELECT category, coalesce(sum(quantity) FILTER (age BETWEEN 1 AND 28), 0) / 28 AS recent_mean,
            coalesce(sum(quantity) FILTER (age BETWEEN -27 AND 0), 0)::BIGINT AS ahead
        FROM (SELECT order_id, DATE '2025-10-06' - order_date AS age FROM current_orders)
        JOIN current_lines USING (order_id) JOIN current_products USING (product_id)
        WHERE quantity > 0 AND category IS NOT NULL GROUP BY 1 HAVING max(age) > 0""",
    ).set_index("category")

    assert len(forecast) == 28 * len(sales)
    assert (
        forecast.groupby("category")["actual_units"].sum().to_dict()
        == sales["ahead"].to_dict()
    )
    baseline_error = (
        (forecast["actual_units"] - forecast["category"].map(sales["recent_mean"]))
        .abs()
        .sum()
    )
    assert (
        forecast["actual_units"] - forecast["forecast_units"]
    ).abs().sum() <= 0.95 * baseline_error


@pytest.fixture(scope="module")
def predictions_of(request, spark, dirty_shop, empty_shop, tmp_path_factory):
    """Run each model on dirty tables, the same tables with extra orders after every cutoff, and empty tables."""
    tables = generate_dirty_tables(seed=1)
    arrived_at = tables["shop_orders"][0][-1]
    for seq_no in range(10**6, 10**6 + 40):
        future_id = f"later {seq_no}"
        tables["shop_orders"].append(
            (seq_no, future_id, "7", "2025-11-20", 900.0, "Canceled", arrived_at)
        )
        tables["order_details"].append(
            (seq_no, future_id, future_id, "1", 500, 900.0, arrived_at)
        )
        tables["payments"].append(
            (seq_no, future_id, future_id, "Card", "Refunded", 900.0, arrived_at)
        )
        tables["shipments"].append(
            (
                seq_no,
                future_id,
                future_id,
                "Swift",
                None,
                None,
                "2026-01-15",
                arrived_at,
            )
        )
    shops = (
        dirty_shop,
        write_shop_tables(tmp_path_factory.mktemp("later"), tables),
        empty_shop,
    )

    def run_model(name: str) -> list[pd.DataFrame]:
        return [
            getattr(queries, name)(spark, shop).toArrow().to_pandas() for shop in shops
        ]

    with run_ahead(
        request, test_a_model_covers_odd_rows_and_ignores_later_orders, run_model
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("name", MODELS)
def test_a_model_covers_odd_rows_and_ignores_later_orders(
    predictions_of, dirty_shop, name
):
    key_cols, prediction_col, valid_range, expected_keys_sql = MODELS[name]
    predictions, with_future_orders, without_data = (
        df.set_index(key_cols)[prediction_col] for df in predictions_of(name=name)
    )

    assert (
        len(predictions) > 0
        and predictions.index.is_unique
        and predictions.between(*valid_range).all()
    )
    if expected_keys_sql:
        assert set(predictions.index) == set(
            select(dirty_shop, expected_keys_sql).iloc[:, 0]
        )
    assert np.allclose(predictions, with_future_orders[predictions.index], atol=1e-4)
    assert without_data.empty


def test_weekday_seasonality_uses_full_sales_history(spark):
    monday = dt.date(2025, 10, 6)
    recent_sales = [
        ("Tea", monday - dt.timedelta(days=offset), 7) for offset in range(1, 8)
    ]
    old_monday_sale = ("Tea", monday - dt.timedelta(weeks=150), 10_000)
    sales_df = create_df(
        spark,
        "category string, calendar_date date, units long",
        [*recent_sales, old_monday_sale],
    )

    forecast = (
        build_demand_forecast(sales_df, monday, horizon_days=2)
        .orderBy("calendar_date")
        .collect()
    )

    assert forecast[0].forecast_units > 100 * forecast[1].forecast_units


def test_repeat_purchase_model_trains_on_full_order_history(spark):
    cutoff = dt.date(2025, 8, 1)
    history = [
        (f"{i}", cutoff - dt.timedelta(days=offset))
        for i in range(9)
        for offset in range(400, 2000, 30)
    ]
    orders = create_df(
        spark,
        "customer_id string, order_date date",
        [*history, ("new", cutoff - dt.timedelta(days=9))],
    )

    predictions = score_repeat_purchase_probability(orders, cutoff, horizon_days=90)

    assert predictions.where("customer_id = 'new'").first().probability > 0.5


def test_fitting_preserves_feature_precision(spark):
    df = create_df(
        spark, "feature double, outcome boolean", [(0.001, False), (0.002, True)] * 20
    )

    predictions = fit_predict_probability(df, "outcome", df, [col("feature")])

    assert all((row.probability > 0.9) == row.outcome for row in predictions.collect())

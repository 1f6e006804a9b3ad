"""Evaluate the models on holdout data."""

import random
from contextlib import suppress
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    assert_scalable_plan,
    open_duckdb,
)
from tillhouse.crosscheck import prepend_definitions
from tillhouse.functions.times import utc_literal
from tillhouse.models import (
    churn,
    demand,
    queries,
    recommendations,
    ticket_risk,
    ticket_routing,
    topics,
)
from tillhouse.plans.dataset import Dataset

CUTOFF = queries.TRAINING_CUTOFF


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def history(request, samples) -> str:
    return str(samples / request.param)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_ticket_risk_meets_auc_threshold(spark, history):
    scored = queries.ticket_risk_model(spark, history).toPandas()
    assert roc_auc(scored.risk, scored.had_ticket) >= 0.68


def test_ticket_risk_scores_all_holdout_orders_without_leakage(spark, tangled_dir):
    scored = queries.ticket_risk_model(spark, tangled_dir)
    expected = """
        SELECT order_id, max(ticket_count) > 0 AS had_ticket FROM measured_orders
        WHERE order_id IS NOT NULL GROUP BY order_id HAVING min(order_date) >= '2025-01-01'
    """
    assert_matches_sql(
        scored.where("risk BETWEEN 0 AND 1").drop("risk"),
        tangled_dir,
        prepend_definitions(expected),
    )
    data = Dataset(spark, tangled_dir)
    training_tickets = data.tickets.join(scored, "order_id", "left_anti")
    leakage_free = ticket_risk.predict_ticket_risk(
        data.orders.drop("status"), data.items, training_tickets, CUTOFF
    )
    assert_rows_equal(
        leakage_free.drop("had_ticket"), scored.drop("had_ticket").collect()
    )


def test_churn_risk_meets_auc_threshold(spark, history):
    scored = queries.customer_churn_model(spark, history).toPandas()
    assert roc_auc(scored.churn_risk, scored.churned) >= 0.8


def test_churn_risk_scores_all_pre_cutoff_customers_without_leakage(spark, tangled_dir):
    scored = queries.customer_churn_model(spark, tangled_dir)
    expected = """
        SELECT customer_id,
               NOT bool_or(order_date::DATE BETWEEN '2025-01-01' AND '2025-03-31') AS churned
        FROM order_rows WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING min(order_date) < '2025-01-01'
    """
    valid = scored.where("churn_risk BETWEEN 0 AND 1").drop("churn_risk")
    assert_matches_sql(valid, tangled_dir, prepend_definitions(expected))
    data = Dataset(spark, tangled_dir)
    leakage_free = churn.churn_risk(
        data.orders.where(col("order_date") < utc_literal(CUTOFF)),
        data.tickets.where(col("loaded_at") < utc_literal(CUTOFF)),
        CUTOFF,
    )
    assert_rows_equal(leakage_free.drop("churned"), scored.drop("churned").collect())


def test_customer_segments_converge_with_low_inertia(spark, data_dir):
    segmented = queries.customer_segments(spark, data_dir)
    expected = """
        SELECT customer_id, count(*) AS order_count, avg(order_total) AS avg_order_value,
               avg(ticket_count) AS avg_tickets
        FROM measured_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
    """
    assert_matches_sql(
        segmented.drop("segment"), data_dir, prepend_definitions(expected)
    )

    customers = segmented.toPandas()
    features = customers[["avg_order_value", "avg_tickets"]].assign(
        n=np.log(customers.order_count)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    assert distances[customers.index, customers.segment].sum() <= 0.55 * features.size


def test_recommendations_outperform_popularity_baseline(spark, samples):
    data_dir = str(samples / "sf0.1")
    sql = """
        SELECT DISTINCT customer_id, product_id, order_date < '2025-01-01' AS is_early
        FROM raw_items JOIN order_rows USING (order_id)
        SEMI JOIN raw_products p ON p.id = product_id
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    """
    with open_duckdb(data_dir) as conn:
        purchases = conn.sql(prepend_definitions(sql)).df()
    train, holdout = (
        split.groupby("customer_id").product_id.agg(set).to_dict()
        for split in (purchases[purchases.is_early], purchases[~purchases.is_early])
    )
    bestsellers = purchases[purchases.is_early].product_id.value_counts().index.tolist()
    baseline = {
        c: [p for p in bestsellers if p not in purchased][:5]
        for c, purchased in train.items()
    }

    result = queries.product_recommendations(spark, data_dir)
    ranked = result.toPandas().sort_values("position").groupby("customer_id")
    recommended = ranked.product_id.agg(set).to_dict()
    assert ranked.score.is_monotonic_decreasing.all()
    unseen_counts = {
        customer: len(recommended[customer] - train[customer])
        for customer in recommended
    }
    assert unseen_counts == dict.fromkeys(train, 5)

    def count_hits(by_customer):
        return sum(
            not holdout.get(c, set()).isdisjoint(products)
            for c, products in by_customer.items()
        )

    assert count_hits(recommended) > 1.2 * count_hits(baseline)
    assert_scalable_plan(result)


@pytest.mark.parametrize("tile_size", [3, 100])
def test_recommend_returns_all_unpurchased_products_when_few_remain(frame, tile_size):
    catalogue = frame("product_id bigint", [None, 1, *range(1, 8)])
    purchased = {10: range(1, 8), 11: [1, 1, 2, 3, 4], 12: [6, 7]}
    rows = [
        (customer, product) for customer in purchased for product in purchased[customer]
    ]
    items = frame(
        "order_id int, product_id bigint", [*rows, (11, None), (13, 99), (14, 5)]
    )
    train_date = datetime(2024, 1, 1)
    holdout_date = datetime(2025, 1, 1)
    order_rows = [
        *((n, n, train_date) for n in (10, 11, 11, 12, 13)),
        (14, 11, holdout_date),
        (14, None, train_date),
    ]
    orders = frame(
        "order_id int, customer_id bigint, order_date timestamp_ntz", order_rows
    )
    recommended = recommendations.recommend(
        orders, items, catalogue, CUTOFF, tile_size=tile_size
    )
    assert_rows_equal(
        recommended.select("customer_id", "product_id"),
        [
            (customer, p)
            for customer in purchased
            for p in range(1, 8)
            if p not in purchased[customer]
        ],
    )


def test_recommend_learns_co_purchases_across_catalogue_tiles(frame):
    bundles = [range(start, 3000, 503) for start in range(4)]
    held_out = {
        customer: bundles[customer % 4][customer // 4 % 6] for customer in range(240)
    }
    item_rows = [
        (c, product)
        for c in held_out
        for product in bundles[c % 4]
        if product != held_out[c]
    ]
    recommended = recommendations.recommend(
        frame(
            "order_id int, customer_id int, order_date timestamp_ntz",
            [(customer, customer, datetime(2024, 1, 1)) for customer in held_out],
        ),
        frame("order_id int, product_id int", item_rows),
        frame("product_id int", range(3000)),
        CUTOFF,
        top=1,
        tile_size=200,
    )
    assert_rows_equal(recommended.select("customer_id", "product_id"), held_out.items())


def test_recommend_shuffles_less_than_one_factor_vector_per_purchase(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    n_purchases, id_col = 200_000, col("id")
    order_date = lit("2024-01-01").cast("timestamp_ntz")
    orders = spark.range(10_000).select(id_col, id_col, order_date)
    items = spark.range(n_purchases).select(
        id_col % 10_000, pmod(xxhash64(id_col), lit(50))
    )
    files_before = list_shuffle_files()
    recommended = recommendations.recommend(
        orders.toDF("order_id", "customer_id", "order_date"),
        items.toDF("order_id", "product_id"),
        spark.range(50).toDF("product_id"),
        CUTOFF,
    )
    shuffle_bytes = 0
    for file in list_shuffle_files() - files_before:
        # Spark may clean up a finished shuffle at any moment.
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert 0 < shuffle_bytes < 64 * n_purchases
    assert recommended.count() == 50_000


def test_forecast_learns_historical_seasonality_and_short_term_trend():
    seasonal_counts = {
        age: 500 if age > 400 and age % 7 == 0 else 100 for age in range(700)
    }
    assert np.argmax(demand._forecast_chain_factors(seasonal_counts, 7)) == 6
    assert np.ptp(demand._forecast_chain_factors(seasonal_counts, 7)) > 0.3
    trending_counts = {age: round(1000 * 0.95 ** (age / 7)) for age in range(70)}
    assert min(demand._forecast_chain_factors(trending_counts, 7)) > 1.1


def test_forecast_outperforms_trailing_store_mean(spark, samples):
    data_dir = str(samples / "sf0.1")
    sql = """
        SELECT store_id, count(*) / 56 FROM order_rows
        WHERE DATE '2025-03-01' - order_date::DATE BETWEEN 1 AND 56 GROUP BY store_id
    """
    with open_duckdb(data_dir) as conn:
        means = dict(conn.sql(prepend_definitions(sql)).fetchall())
    forecast = queries.store_demand_forecast(spark, data_dir).toPandas()
    squared_error = ((forecast.forecast_orders - forecast.actual_orders) ** 2).sum()
    assert (
        squared_error
        <= 0.7 * ((forecast.store_id.map(means) - forecast.actual_orders) ** 2).sum()
    )


def test_forecast_reproduces_weekly_pattern_and_includes_inactive_stores(frame):
    start = datetime(2025, 3, 1)
    days = [start + timedelta(n) for n in range(-140, 7)]
    rows = [(1, day) for day in days for _ in range(20 if day.weekday() == 4 else 5)]
    rows += [(2, datetime(2000, 1, 1)), (3, start), (None, days[0]), (4, None)]
    orders = frame("store_id int, order_date timestamp_ntz", rows)
    forecast = demand.forecast_demand(orders, start.date(), days=7).collect()
    assert sorted(row[:2] for row in forecast) == [
        (s, day.date()) for s in (1, 2) for day in days[-7:]
    ]
    for row in forecast:
        assert row.forecast_orders == pytest.approx(row.actual_orders, abs=0.2)


def test_routing_meets_accuracy_threshold(spark, history):
    labelled = (
        queries.ticket_category_model(spark, history)
        .toPandas()
        .dropna(subset="category")
    )
    assert (labelled.predicted_category == labelled.category).mean() >= 0.74


@pytest.mark.parametrize(
    ("labels", "allowed"),
    [
        ((None, None), {None}),
        (("late", None), {"late"}),
        (("late", "bill"), {"late", "bill"}),
    ],
)
def test_routing_returns_one_row_per_new_ticket(frame, labels, allowed):
    train_date = datetime(2024, 1, 1)
    holdout_date = datetime(2025, 1, 1)
    rows = [
        ("a", "slow courier", labels[0], train_date),
        ("a", None, None, holdout_date),
        ("b", "card", labels[1], train_date),
    ]
    rows += [
        ("c", None, None, holdout_date),
        ("d", "so SLOW", "unseen", holdout_date),
        (None, "card", None, holdout_date),
    ]
    tickets = frame(
        "ticket_id string, message string, category string, loaded_at timestamp_ntz",
        rows,
    )
    routed = (
        ticket_routing.route_tickets(tickets, date(2025, 1, 1))
        .orderBy("ticket_id")
        .collect()
    )
    assert [row.ticket_id for row in routed] == ["c", "d"]
    assert routed[0].predicted_category in allowed
    assert routed[1].predicted_category == labels[0]


def test_routing_supports_high_cardinality_categories(frame):
    keywords = [
        "".join(chr(ord("a") + int(digit)) for digit in f"{n:03}") for n in range(300)
    ]
    rows = [
        (f"{year} {word}", f"my {word} broke", f"team {word}", datetime(year, 1, 1))
        for word in keywords
        for year in (2024, 2025)
    ]
    tickets = frame(
        "ticket_id string, message string, category string, loaded_at timestamp_ntz",
        rows,
    )
    assert_rows_equal(
        ticket_routing.route_tickets(tickets, date(2025, 1, 1)),
        [(f"2025 {word}", f"team {word}", f"team {word}") for word in keywords],
    )


def test_monthly_topics_recovers_known_topics_and_ignores_product_names(frame):
    # The complaint templates and product names are synthetic test data.
    templates = [
        "The {} was stone cold",
        "My {} leaked everywhere",
        "Overcharged for a {} today",
    ]
    products = [
        "spiced lentil bowl",
        "frosted walnut tart",
        "smoky leek soup",
        "velvet plum cake",
    ]
    rng, day = random.Random(0), datetime(2024, 5, 6)
    rows = [
        (f"ticket {n}", template.format(rng.choice(products)), None, day, day)
        for n in range(30)
        for template in templates
    ]
    rows += [
        (None, templates[0].format(product), None, None, day) for product in products
    ]
    tickets = frame(
        "ticket_id string, message string, category string,"
        " ticket_created_at timestamp_ntz, loaded_at timestamp_ntz",
        rows,
    )
    assert_rows_equal(
        topics.monthly_topics(tickets, frame("name string", products), topics=3).select(
            "top_terms", "ticket_count"
        ),
        [("cold stone", 34), ("everywhere leaked", 30), ("overcharged today", 30)],
    )


def test_topics_are_more_granular_than_categories_and_exclude_greetings(spark, samples):
    monthly_topics = queries.ticket_topics(spark, str(samples / "sf0.01")).toPandas()
    assert not monthly_topics.duplicated(["topic", "ticket_month"]).any()
    assert (
        monthly_topics.top_terms.nunique()
        > 2 * monthly_topics.leading_category.nunique()
    )
    assert not monthly_topics.top_terms.str.contains("hello|regards|merci").any()
    double_charges = monthly_topics[monthly_topics.top_terms.str.contains("charged")]
    assert double_charges.leading_category.mode()[0] == "billing"

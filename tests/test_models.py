"""Validate models and approximations against exact results and holdout data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_duckdb, utc, values
from tillhouse.analytics.customer_models import (
    churn_model,
    customer_clusters,
    predict_churn,
    rfm_quintile_scores,
    with_clusters,
)
from tillhouse.analytics.customers import load_customer_orders
from tillhouse.analytics.demand import load_demand_orders
from tillhouse.analytics.demand_model import demand_model, fit_and_forecast_demand
from tillhouse.analytics.finance import order_audit_sample
from tillhouse.analytics.sessions import approx_store_visitors
from tillhouse.functions.dates import utc_midnight
from tillhouse.operators.frames import literal_frame
from tillhouse.plans.tables import SourceViews
from tillhouse.statements import prepend_dependency_ctes

BUYERS_QUERY = """
    SELECT customer_id, recency_days, total_orders, total_spend
    FROM customer_rfm_scores
    WHERE recency_days IS NOT NULL AND total_spend IS NOT NULL
"""
BUYER_SCHEMA = (
    "customer_id string, recency_days int, total_orders bigint, total_spend double"
)
ORDER_SCHEMA = "customer_id string, order_date timestamp, final_amount double"
DEMAND_CUTOFF = date(2024, 10, 3)


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_folder, data_dir):
    return odd_folder if request.param == "odd" else str(data_dir / request.param)


def _run_sql(folder, query):
    with connect_duckdb(folder) as database:
        return database.sql(prepend_dependency_ctes(query)).to_arrow_table()


@pytest.mark.parametrize(
    "job",
    [
        approx_store_visitors,
        churn_model,
        customer_clusters,
        demand_model,
        order_audit_sample,
        rfm_quintile_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert values(job(spark, empty_folder)) == []


def test_quintiles_are_within_one_percent_of_exact_ranks(spark, folder):
    scores_df = rfm_quintile_scores(spark, folder)
    assert_same_rows(
        scores_df.select(scores_df.columns[:4]), _run_sql(folder, BUYERS_QUERY)
    )
    pdf = scores_df.toPandas()
    metrics = {
        "recency_quintile": -pdf.recency_days,
        "frequency_quintile": pdf.total_orders,
        "monetary_quintile": pdf.total_spend,
    }
    tolerance = 0.01 + 1 / len(pdf)
    for score_col, metric in metrics.items():
        pct_rank = (metric.rank(method="min") - 1) / len(pdf)
        min_score, max_score = (
            np.clip(1 + (5 * (pct_rank + offset)) // 1, 1, 5)
            for offset in (-tolerance, tolerance)
        )
        assert pdf[score_col].between(min_score, max_score).all()
        scores_by_value = pdf[score_col].groupby(metric)
        assert scores_by_value.nunique().max() == 1
        assert scores_by_value.first().is_monotonic_increasing


def test_kmeans_converges_with_low_within_cluster_variance(spark, folder):
    pdf = (
        customer_clusters(spark, folder)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    buyers_pdf = (
        _run_sql(folder, BUYERS_QUERY).to_pandas().set_index("customer_id").sort_index()
    )
    log_features = pdf.drop(columns="cluster").to_numpy()
    np.testing.assert_allclose(log_features, np.log1p(buyers_pdf.clip(lower=0)))

    assert set(pdf.cluster) == set(range(5))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[pdf.cluster == label].mean(axis=0) for label in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.98
    assert sq_distances[np.arange(len(pdf)), pdf.cluster].sum() <= (points**2).sum() / 2


def test_clusters_do_not_depend_on_row_order(spark, odd_folder):
    buyers_df = spark.createDataFrame(_run_sql(odd_folder, BUYERS_QUERY))
    assert_same_rows(with_clusters(buyers_df), with_clusters(buyers_df.repartition(5)))


@pytest.mark.parametrize("points", [1, 3, 5, 6])
def test_cluster_count_equals_distinct_points_up_to_k(spark, points):
    point_ids = [0] * 200 + list(range(points))
    rows = [
        (str(i), 7, 1 + point_id, 10.0**point_id)
        for i, point_id in enumerate(point_ids)
    ]
    clustered_df = with_clusters(literal_frame(spark, rows, BUYER_SCHEMA))
    assignments = set(values(clustered_df, "log_orders", "cluster"))
    assert len(assignments) == points
    assert len({cluster for _, cluster in assignments}) == min(points, 5)


def _area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_churn_features_use_only_orders_before_cutoff(spark, odd_folder):
    expected_query = """
        SELECT
            customer_id,
            (DATE '2024-07-01' - max(day) FILTER (past))::INTEGER AS recency_days,
            count(*) FILTER (past) AS total_orders,
            coalesce(sum(final_amount::DECIMAL) FILTER (past), 0)::DOUBLE AS total_spend,
            (count(*) FILTER (NOT past AND year(day) = 2024) = 0)::INTEGER AS churned
        FROM (
            SELECT *, order_date::DATE AS day, day < '2024-07-01' AS past FROM silver_sales_orders
        )
        SEMI JOIN silver_customers USING (customer_id)
        GROUP BY customer_id
        HAVING total_orders > 0
    """
    predictions_df = churn_model(spark, odd_folder)
    assert_same_rows(
        predictions_df.drop("churn_probability"), _run_sql(odd_folder, expected_query)
    )
    assert all(0 <= prob <= 1 for prob in values(predictions_df, "churn_probability"))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_churn_model_meets_recency_auc_and_beats_constant_baseline(
    spark, data_dir, size
):
    pdf = churn_model(spark, str(data_dir / size)).toPandas()
    recency_auc = _area_under_curve(pdf.recency_days, pdf.churned)
    assert _area_under_curve(pdf.churn_probability, pdf.churned) >= recency_auc - 0.03
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)


@pytest.mark.parametrize(
    "opened", [date(2023, 9, 1), date(2024, 1, 1), date(2024, 3, 1)]
)
def test_churn_model_meets_baselines_with_short_history(spark, data_dir, opened):
    tables = SourceViews(spark, str(data_dir / "sf0.1"))
    orders_df = load_customer_orders(tables).where(
        F.col("order_date") >= utc_midnight(opened)
    )
    customers_df = tables.silver("customers", "customer_id")
    pdf = predict_churn(customers_df, orders_df, date(2025, 1, 1)).toPandas()
    recency_auc = _area_under_curve(pdf.recency_days, pdf.churned)
    assert _area_under_curve(pdf.churn_probability, pdf.churned) >= recency_auc - 0.03
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)


def test_churn_model_separates_lapsed_and_active_customers(spark):
    months = [
        utc(f"{year}-{month:02}-15") for year in (2023, 2024) for month in range(1, 13)
    ]
    order_times = {f"steady {n}": months[n % 6 :] for n in range(30)}
    order_times |= {f"lapsed {n}": months[: 1 + n % 9] for n in range(30)}
    rows = [
        (customer, ts, 100.0) for customer, times in order_times.items() for ts in times
    ]
    edge_cases = [
        ("steady 0", None, 1.0),
        ("steady 1", months[5], None),
        ("lapsed 0", months[0], -500.0),
    ]
    orders_df = literal_frame(spark, rows + edge_cases, ORDER_SCHEMA)
    predictions_df = predict_churn(
        orders_df.select("customer_id"), orders_df, date(2025, 1, 1)
    )
    actual = values(predictions_df, "customer_id", "churned", "churn_probability")
    assert len(actual) == 60
    assert all(
        name.startswith("lapsed") == churned == (prob > 0.5)
        for name, churned, prob in actual
    )


def test_post_cutoff_orders_do_not_leak_into_churn_predictions(spark, odd_folder):
    tables = SourceViews(spark, odd_folder)
    customers_df = tables.silver("customers", "customer_id")
    orders_df = load_customer_orders(tables)
    history_df = orders_df.where(F.col("order_date") < utc_midnight(date(2024, 7, 1)))
    full_result_df, history_result_df = (
        predict_churn(customers_df, input_df, date(2025, 1, 1)).drop("churned")
        for input_df in (orders_df, history_df)
    )
    assert_same_rows(full_result_df, history_result_df)


def test_demand_model_beats_trailing_year_mean_on_holdout(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    key_cols = ["product_id", "store_id"]
    daily_sales_query = """
        SELECT product_id, store_id, order_date::DATE AS forecast_date, count(*) AS sold
        FROM silver_sales_orders
        WHERE order_status != 'cancelled' AND order_date IS NOT NULL
        GROUP BY ALL
    """
    sales_pdf = _run_sql(folder, daily_sales_query).to_pandas()
    in_trailing_year = sales_pdf.forecast_date.between(
        DEMAND_CUTOFF - timedelta(365), DEMAND_CUTOFF, "left"
    )
    baseline = (sales_pdf[in_trailing_year].groupby(key_cols).sold.sum() / 365).rename(
        "baseline"
    )
    pdf = demand_model(spark, folder).toArrow().to_pandas()
    pdf = (
        pdf.join(baseline, on=key_cols)
        .merge(sales_pdf, how="left")
        .fillna({"baseline": 0, "sold": 0})
    )
    assert len(pdf) == pdf.product_id.nunique() * pdf.store_id.nunique() * 90
    assert (pdf.actual_demand == pdf.sold).all()

    errors = pdf[["predicted_demand", "baseline"]].sub(pdf.sold, axis="index")
    row_mse = (errors**2).mean()
    daily_mse = (errors.groupby(pdf.forecast_date).sum() ** 2).mean()
    assert row_mse.predicted_demand <= 1.02 * row_mse.baseline
    assert daily_mse.predicted_demand < daily_mse.baseline
    assert pdf.sold.between(pdf.lower_bound, pdf.upper_bound).mean() >= 0.9
    assert (
        pdf.upper_bound - pdf.lower_bound
    ).mean() < 1 + 5 * row_mse.predicted_demand**0.5


def test_demand_forecast_stays_calibrated_with_large_counts_and_outlier(spark):
    days = [DEMAND_CUTOFF + timedelta(offset) for offset in range(-400, 90)]
    noise = np.random.default_rng(4).gamma(100, 0.01, len(days))
    base_demand = {day: 2000 if day.weekday() == 3 else 1000 for day in days}
    counts = [
        (day, int(base_demand[day] * factor))
        for day, factor in zip(days, noise, strict=True)
    ]
    counts += [(DEMAND_CUTOFF - timedelta(20), 280_000), (None, 5)]
    orders_df = literal_frame(spark, counts, "order_day date, n int").selectExpr(
        "'1' AS product_id", "'1' AS store_id", "order_day", "explode(sequence(1, n))"
    )
    keys_df = literal_frame(spark, [("1", "1")], "product_id string, store_id string")
    pdf = fit_and_forecast_demand(keys_df, keys_df, orders_df, DEMAND_CUTOFF).toPandas()
    np.testing.assert_allclose(
        pdf.predicted_demand, pdf.forecast_date.map(base_demand), rtol=0.15
    )
    assert pdf.actual_demand.between(pdf.lower_bound, pdf.upper_bound).mean() >= 0.9
    rmse = ((pdf.actual_demand - pdf.predicted_demand) ** 2).mean() ** 0.5
    assert (pdf.upper_bound - pdf.lower_bound).mean() < 1 + 5 * rmse


@pytest.mark.parametrize("years", [12, 120])
def test_demand_forecast_includes_very_old_orders(spark, years):
    days = [DEMAND_CUTOFF - timedelta(365 * years + offset) for offset in range(60)]
    rows = [(product, "1", day) for day in days for product in "aaab"]
    orders_df = literal_frame(
        spark, rows, "product_id string, store_id string, order_day date"
    )
    products_df, stores_df = (
        orders_df.select(name).distinct() for name in ("product_id", "store_id")
    )
    pdf = fit_and_forecast_demand(
        products_df, stores_df, orders_df, DEMAND_CUTOFF
    ).toPandas()
    mean_demand = pdf.groupby("product_id").predicted_demand.mean()
    assert 1 > mean_demand["a"] > mean_demand["b"] > 0


def test_post_cutoff_orders_do_not_leak_into_demand_forecast(spark, odd_folder):
    orders_df = load_demand_orders(SourceViews(spark, odd_folder))
    products_df = literal_frame(
        spark, [("1",), ("2",), ("never sold",)], "product_id string"
    )
    stores_df = literal_frame(spark, [("1",), ("just opened",)], "store_id string")
    full_result_df, history_result_df, cold_start_df = (
        fit_and_forecast_demand(
            products_df, stores_df, orders_df.where(predicate), DEMAND_CUTOFF
        ).drop("actual_demand")
        for predicate in (F.lit(True), F.col("order_day") < DEMAND_CUTOFF, F.lit(False))
    )
    assert_same_rows(full_result_df, history_result_df)
    within_bounds = (
        "0 <= lower_bound AND predicted_demand BETWEEN lower_bound AND upper_bound"
    )
    assert (
        full_result_df.where(within_bounds).count()
        == cold_start_df.where(within_bounds).count()
        == 3 * 2 * 90
    )


def test_audit_samples_a_quarter_of_paid_orders_per_month(spark, folder):
    paid_orders_query = """
        SELECT order_id, order_date, order_status, final_amount, count(*) AS payments
        FROM silver_sales_orders JOIN silver_payment_transactions USING (order_id)
        WHERE year(order_date) = 2024
        GROUP BY ALL
    """
    population = _run_sql(folder, paid_orders_query)
    sample_df = order_audit_sample(spark, folder)
    orders_pdf = population.to_pandas()
    is_sampled = orders_pdf.order_id.isin(values(sample_df, "order_id"))
    assert_same_rows(sample_df, population.filter(is_sampled.to_numpy()))
    for group in [
        is_sampled,
        *(month for _, month in is_sampled.groupby(orders_pdf.order_date.dt.month)),
    ]:
        assert abs(group.sum() - len(group) / 4) <= 2 * len(group) ** 0.5 + 1


def test_visitor_estimates_are_within_five_percent(spark, folder):
    exact_counts_query = """
        SELECT
            ['store_month', 'store', NULL, 'total'][1 + grouping(store, folder)],
            store, folder, count(DISTINCT trim(session_id, ' ')), count(DISTINCT trim(user_id, ' '))
        FROM (
            SELECT *, trim(store_id, ' ') AS store, printf('%04d-%02d', year, month) AS folder
            FROM clickstream
        )
        GROUP BY ROLLUP (store, folder)
    """
    with connect_duckdb(folder) as database:
        exact = {
            row[:3]: row[3:] for row in database.sql(exact_counts_query).fetchall()
        }
    estimated = {
        row[:3]: row[3:] for row in values(approx_store_visitors(spark, folder))
    }
    assert estimated == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }

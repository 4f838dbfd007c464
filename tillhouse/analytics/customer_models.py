"""Customer models: RFM quintile scoring, k-means clustering and churn prediction."""

from calendar import monthrange
from datetime import date, timedelta
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import load_customer_orders, load_rfm_metrics
from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.frames import literal_frame
from tillhouse.plans.tables import open_tables
from tillhouse.storage.scratch import materialize

QUINTILE_PROBABILITIES = (0.2, 0.4, 0.6, 0.8)
# The relative rank error of each quintile boundary is at most 1 / QUINTILE_ACCURACY.
QUINTILE_ACCURACY = 10_000

NUM_CLUSTERS = 5
CLUSTER_FEATURES = {
    "log_recency": "recency_days",
    "log_orders": "total_orders",
    "log_spend": "total_spend",
}
# Maximum fraction of unexplained variance for a k-means run to be accepted without a restart.
MAX_RESIDUAL_RATIO = 0.5
MAX_KMEANS_RUNS = 5

CHURN_MONTHS = 6
# Fraction of the horizon added to every customer's tenure to smooth the order rate, so that a
# first order placed yesterday doesn't imply one order per day.
NEW_CUSTOMER_FRACTION = 0.5

TRAINING_ROWS_PER_TASK = 500_000
MIN_TRAINING_TASKS = 8


def _clamped_log1p(column: Column | str) -> Column:
    return F.log1p(F.greatest(column, F.lit(0)))


def _repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Hash-partition and sort by all columns to make training reproducible.

    MLlib samples and aggregates gradients per partition, so the same rows in a different order
    would produce a different model.
    """
    num_partitions = max(MIN_TRAINING_TASKS, ceil(row_count / TRAINING_ROWS_PER_TASK))
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


def _load_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return (
        load_rfm_metrics(open_tables(spark, folder))
        .filter("recency_days IS NOT NULL AND total_spend IS NOT NULL")
        .select("customer_id", "recency_days", "total_orders", "total_spend")
    )


def with_quintiles(buyers: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5 based on the fraction of customers who rank strictly lower.

    Quintile boundaries come from a mergeable sketch to avoid a global sort. Scores compare values
    with these boundaries, so ties get the same score and a better value never scores lower.
    """
    metrics = {
        "recency_quintile": -F.col("recency_days"),
        "frequency_quintile": F.col("total_orders"),
        "monetary_quintile": F.col("total_spend"),
    }
    buyers = materialize(buyers)
    bounds = buyers.agg(
        *(
            F.percentile_approx(
                metric, QUINTILE_PROBABILITIES, QUINTILE_ACCURACY
            ).alias(name)
            for name, metric in metrics.items()
        )
    ).first()
    return buyers.withColumns(
        {
            name: sum(
                ((metric > bound).cast("int") for bound in bounds[name] or ()), F.lit(1)
            )
            for name, metric in metrics.items()
        }
    )


def with_clusters(buyers: DataFrame) -> DataFrame:
    """Cluster customers with k-means on standardised, log-transformed RFM metrics."""
    log_features = (
        _clamped_log1p(metric).alias(name) for name, metric in CLUSTER_FEATURES.items()
    )
    customers = materialize(buyers.select("customer_id", *log_features))
    # Round to remove floating-point differences that depend on summation order.
    row_count, *feature_stats = customers.agg(
        F.count("*"),
        *(
            F.array(F.round(F.avg(name), 9), F.round(F.stddev_pop(name), 9))
            for name in CLUSTER_FEATURES
        ),
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, feature_stats, strict=True)
        if stddev
    ]
    if not z_scores:
        return customers.withColumn("cluster", F.lit(0))

    features = array_to_vector(F.array(*z_scores)).alias("features")
    weighted = _repartition_deterministically(
        customers.groupBy(*CLUSTER_FEATURES).count(), row_count
    )
    model = _fit_clusters(
        weighted.select(features, "count"), total_cost=row_count * len(z_scores)
    )
    return model.transform(customers.select("*", features)).drop("features")


def _fit_clusters(points: DataFrame, total_cost: float) -> KMeansModel:
    """Fit k-means with successive seeds until a run has no empty clusters and a low residual.

    An exact fit is always accepted. If no run qualifies, return the best one.
    """
    runs = []
    for seed in range(MAX_KMEANS_RUNS):
        model = KMeans(
            k=NUM_CLUSTERS,
            seed=seed,
            initSteps=2 + seed,
            maxIter=100,
            tol=0.005,
            weightCol="count",
            predictionCol="cluster",
        ).fit(points)
        empty_clusters = NUM_CLUSTERS - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        residual_ratio = model.summary.trainingCost / total_cost
        if residual_ratio == 0 or (
            empty_clusters == 0 and residual_ratio <= MAX_RESIDUAL_RATIO
        ):
            return model
        runs.append((empty_clusters, residual_ratio, seed, model))
    return min(runs)[-1]


def _subtract_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def _customer_snapshot(cutoff: date, horizon_end: date) -> Column:
    """Build an aggregate expression for a customer's metrics before ``cutoff`` and churn label.

    A customer has churned if they placed no orders in ``[cutoff, horizon_end)``.
    """
    day = F.col("day")
    before_cutoff = day < cutoff
    return F.struct(
        F.datediff(F.lit(cutoff), F.max(F.when(before_cutoff, day))).alias(
            "recency_days"
        ),
        F.count_if(before_cutoff).alias("total_orders"),
        sum_or_zero(F.when(before_cutoff, F.col("final_amount"))).alias("total_spend"),
        (F.count_if(~before_cutoff & (day < horizon_end)) == 0)
        .cast("int")
        .alias("churned"),
        F.datediff(F.lit(cutoff), F.min(F.when(before_cutoff, day))).alias(
            "tenure_days"
        ),
    )


def _churn_features(horizon_days: int) -> list[Column]:
    """Build features from rates rather than totals, with times scaled to the prediction horizon.

    This lets a model trained on one horizon generalise to a later, longer one.
    """
    order_count = F.col("total_orders")
    daily_order_rate = order_count / (
        F.col("tenure_days") + NEW_CUSTOMER_FRACTION * horizon_days
    )
    return [
        _clamped_log1p(F.col("recency_days") / horizon_days),
        F.log(daily_order_rate * horizon_days),
        _clamped_log1p(F.col("recency_days") * daily_order_rate),
        _clamped_log1p(F.col("total_spend") / order_count),
    ]


def _training_split_date(orders: DataFrame, cutoff: date) -> date:
    """Return the later of six months before ``cutoff`` and the median pre-cutoff order date."""
    history = orders.filter(F.col("day") < cutoff)
    (median_age,) = history.agg(F.median(F.datediff(F.lit(cutoff), "day"))).first()
    return max(
        _subtract_months(cutoff, CHURN_MONTHS), cutoff - timedelta(int(median_age or 1))
    )


def _fit_churn(training: DataFrame, features: list[Column]) -> LogisticRegressionModel:
    """Fit a logistic regression model for churn.

    Two synthetic rows at the feature means, one per class, act as a prior so that the model can be
    fitted even on empty or single-class training data.
    """
    row_count, *means = training.agg(
        F.count("*"),
        *(F.zeroifnull(F.round(F.avg(feature), 6)) for feature in features),
    ).first()
    prior = literal_frame(
        training.sparkSession,
        [(0, means), (1, means)],
        "churned int, values array<double>",
    )
    examples = prior.union(
        _repartition_deterministically(training, row_count).select(
            "churned", F.array(*features)
        )
    )
    # L2 regularisation acts as a fixed prior on the coefficients, so it weakens with more rows.
    estimator = LogisticRegression(labelCol="churned", regParam=1 / (row_count + 2))
    return estimator.fit(
        examples.select("churned", array_to_vector("values").alias("features"))
    )


def predict_churn(customers: DataFrame, orders: DataFrame, today: date) -> DataFrame:
    """Return churn probabilities and actual outcomes for the six months before ``today``.

    The model is trained on the preceding period, so no orders from the evaluation period leak into
    training.
    """
    cutoff = _subtract_months(today, CHURN_MONTHS)
    orders = orders.withColumn("day", utc_date("order_date"))
    split_date = _training_split_date(orders, cutoff)
    snapshots = materialize(
        orders.groupBy("customer_id")
        .agg(
            _customer_snapshot(split_date, cutoff).alias("training"),
            _customer_snapshot(cutoff, today).alias("scoring"),
        )
        .filter("scoring.total_orders > 0")
        .join(customers, "customer_id", "left_semi")
    )
    training = snapshots.select("customer_id", "training.*").filter("total_orders > 0")
    model = _fit_churn(training, _churn_features((cutoff - split_date).days))
    terms = zip(
        _churn_features((today - cutoff).days),
        model.coefficients.toArray(),
        strict=True,
    )
    log_odds = sum(
        (feature * float(weight) for feature, weight in terms), F.lit(model.intercept)
    )
    return (
        snapshots.select("customer_id", "scoring.*")
        .withColumn("churn_probability", F.round(1 / (1 + F.exp(-log_odds)), 6))
        .drop("tenure_days")
    )


def rfm_quintile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers who have orders by RFM quintile instead of fixed thresholds."""
    return with_quintiles(_load_buyers(spark, folder))


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and spend."""
    return with_clusters(_load_buyers(spark, folder))


def churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a logistic regression model that predicts customer churn probability."""
    tables = open_tables(spark, folder)
    customers = tables.silver("customers", "customer_id")
    return predict_churn(customers, load_customer_orders(tables), tables.settings.today)

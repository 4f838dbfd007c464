"""Product rating metrics from customer reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.tables import open_tables

STARS = range(1, 6)


def aggregate_product_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate ratings per product, including products with no reviews or no catalog entry."""
    valid_rating = F.when(F.col("rating").isin(*STARS), F.col("rating"))
    count_exprs = {
        "reviews": F.count("*"),
        **{f"stars_{stars}": F.count_if(valid_rating == stars) for stars in STARS},
        "invalid_ratings": F.count_if(valid_rating.isNull()),
    }
    rating_stats = reviews.groupBy("product_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.avg(valid_rating).alias("avg_rating"),
        F.count_if("verified_purchase").alias("verified_reviews"),
    )
    return (
        products.join(rating_stats, "product_id", "full")
        .fillna(0, [*count_exprs, "verified_reviews"])
        .withColumn("verified_share", F.try_divide("verified_reviews", "reviews"))
    )


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's rating distribution, mean rating and share of verified reviews."""
    tables = open_tables(spark, folder)
    return aggregate_product_ratings(
        tables.silver("products", "product_id", "product_name"),
        tables.silver("product_reviews", "product_id", "rating", "verified_purchase"),
    )

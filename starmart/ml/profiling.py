"""Descriptive models for customer segmentation and feature analysis."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.ml.inputs import LABELS, SEED, with_log_scaled_features
from starmart.operators.frames import create_literal_df
from starmart.plans.history import PROFILE_FEATURES
from starmart.sources.scratch import materialize

NUM_SEGMENTS = 5
SEGMENT_FEATURES = ("recency_days", "total_purchases", "total_revenue")

L2_PENALTY = 0.005


def segments(features: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster customers by log recency, frequency and revenue; segment 1 has the highest revenue."""
    customers = materialize(features.select("sk_cliente", *SEGMENT_FEATURES))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(1))

    vectors = with_log_scaled_features(customers, SEGMENT_FEATURES)
    model = KMeans(k=num_segments, seed=SEED, maxIter=200, tol=1e-3).fit(vectors)
    revenue = [
        centroid[SEGMENT_FEATURES.index("total_revenue")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(revenue)), key=lambda cluster: -revenue[cluster]
    )
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")).cast(
        "int"
    )
    return model.transform(vectors).select(*customers.columns, segment.alias("segment"))


def feature_coefficients(labelled: DataFrame) -> DataFrame:
    """Return L2-regularised logistic regression coefficients for standardised log features.

    Each coefficient is the change in log-odds per standard deviation, so they are comparable. The
    penalty makes the optimum unique. The result is empty unless both classes are present.
    """
    spark = labelled.sparkSession
    schema = {"term": "string", "coefficient": "double"}
    customers = materialize(labelled.select("label", *PROFILE_FEATURES))
    if customers.select("label").distinct().count() < len(LABELS):
        return create_literal_df(spark, schema, [])

    # MLlib's penalty is regParam / 2 times the squared weights.
    regression = LogisticRegression(regParam=2 * L2_PENALTY, maxIter=500, tol=1e-8)
    model = regression.fit(
        with_log_scaled_features(customers, PROFILE_FEATURES, centre=True)
    )
    terms = [
        *zip(PROFILE_FEATURES, model.coefficients.toArray().tolist()),
        ("intercept", model.intercept),
    ]
    return create_literal_df(spark, schema, [dict(zip(schema, term)) for term in terms])

"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.analytics.buyers import BUYER_KEY
from ordermart.sources.literals import literal_rows

# Log-transform order counts and spend so that their long tails do not dominate the distances.
RFM_FEATURES = {
    "recency": "double(recency_days)",
    "frequency": "ln(order_count)",
    "spend": "log1p(greatest(total_paid, 0))",
}


def segment_buyers(buyer_totals: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Assign each buyer a zero-based `segment` using k-means on standardized RFM features.

    If there are at most `k` distinct feature vectors, each gets its own segment.
    """
    rfm_df = buyer_totals.withColumns(
        {name: F.expr(sql) for name, sql in RFM_FEATURES.items()}
    )
    distinct_points = rfm_df.select(*RFM_FEATURES).distinct().take(k + 1)
    if len(distinct_points) > k:
        labelled = _cluster(rfm_df, k, seed)
    else:
        schema = ", ".join(
            ["segment int", *(f"{name} double" for name in RFM_FEATURES)]
        )
        labels = [
            (label, *point) for label, point in enumerate(sorted(distinct_points))
        ]
        labelled = rfm_df.join(
            literal_rows(rfm_df.sparkSession, schema, labels), [*RFM_FEATURES]
        )
    return labelled.select(
        BUYER_KEY, "recency_days", "order_count", "total_paid", "segment"
    )


def _cluster(rfm_df: DataFrame, k: int, seed: int) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(RFM_FEATURES), outputCol="point"
    ).transform(rfm_df)
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    scaled = scaler.fit(assembled).transform(assembled)
    # Use k initialization steps: Spark fails if initialization finds too few centroids, and a step
    # may find only one (an extreme outlier).
    kmeans = KMeans(
        k=k, initSteps=k, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(scaled).transform(scaled)

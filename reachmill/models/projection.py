"""PCA projection of feature vectors, for visualizing a population."""

from pyspark.ml.feature import PCA
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, expr, lit

from reachmill.functions.features import dense_values
from reachmill.scratch import checkpoint


def principal_components(vectors: DataFrame, component_count: int) -> DataFrame:
    """Replace `features` with `coordinates` on the top principal components of the mean-centred features.

    Centring would densify sparse vectors, so they are projected uncentred and the projected mean is
    subtracted afterwards. Only aggregates (the mean and covariance matrix) are collected to the driver.
    """
    vectors = checkpoint(vectors)
    passthrough_columns = [name for name in vectors.columns if name != "features"]
    if vectors.limit(2).count() < 2:
        return vectors.select(
            *passthrough_columns,
            array_repeat(lit(0.0), component_count).alias("coordinates"),
        )
    mean = vectors.select(Summarizer.mean(col("features"))).first()[0].toArray()
    model = PCA(k=component_count, inputCol="features", outputCol="projected").fit(
        vectors
    )
    offsets = (mean @ model.pc.toArray()).tolist()
    projected_df = model.transform(vectors).select(
        *passthrough_columns, dense_values(col("projected")).alias("projected")
    )
    centred_sql = ", ".join(
        f"projected[{axis}] - ({offset!r}D)" for axis, offset in enumerate(offsets)
    )
    return projected_df.select(
        *passthrough_columns, expr(f"array({centred_sql})").alias("coordinates")
    )

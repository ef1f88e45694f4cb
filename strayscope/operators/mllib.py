"""MLlib k-means, for comparison with ``kmeans`` and for teams that already use MLlib models."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from strayscope.operators.cleaning import assemble
from strayscope.operators.kmeans import UNTIL_CONVERGED, require_cluster_count
from strayscope.operators.scaling import require_points
from strayscope.settings import N_MICRO_CLUSTERS, SEED, XY


def cluster_with_mllib(
    df: DataFrame,
    features: Sequence[str] = XY,
    k: int = N_MICRO_CLUSTERS,
    seed: int = SEED,
) -> tuple[DataFrame, KMeansModel]:
    """Fit k-means on the rows with finite features and return them with a ``cluster_id``, along with the model.

    Labels depend on how the input is partitioned.
    """
    require_cluster_count(k)
    vectors = assemble(df, features, "_features").withColumn(
        "_features", array_to_vector("_features")
    )
    n_found = len(vectors.select().take(2))
    require_points(n_found, features)
    if n_found == 1:
        raise ValueError("MLlib cannot fit k-means to a single point")
    model = KMeans(
        k=k,
        seed=seed,
        maxIter=UNTIL_CONVERGED.max_steps,
        tol=UNTIL_CONVERGED.tolerance,
        featuresCol="_features",
        predictionCol="cluster_id",
    ).fit(vectors)
    return model.transform(vectors).drop("_features"), model

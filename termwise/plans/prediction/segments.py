"""Student segmentation by grades, payment behaviour and progress."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.model import DEBT_COLUMN, PERSON_ID_COLUMN
from termwise.operators.frames import run_concurrently
from termwise.plans.retention.paths import mean_grade
from termwise.records import LEVEL_COL
from termwise.sources.storage import materialize
from termwise.warehouse import Warehouse

_FEATURES = ("mean_grade", "debt_share", "last_level")


def cluster_students(
    warehouse: Warehouse, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each graded student to a k-means segment, using features scaled to unit variance.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` initializations is kept.
    Segments are numbered in ascending order of mean grade.
    """
    students = (
        warehouse.histories()
        .groupBy(PERSON_ID_COLUMN)
        .agg(
            mean_grade().alias("mean_grade"),
            F.expr(f"count_if({DEBT_COLUMN} > 0) / count(*) AS debt_share"),
            F.max(LEVEL_COL).alias("last_level"),
        )
    )
    students = materialize(
        students.filter("mean_grade IS NOT NULL"), "student-features"
    )
    stddevs = students.agg(*map(F.stddev_pop, _FEATURES)).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(_FEATURES, stddevs) if stddev
    ]
    if not scaled_features:
        return students.withColumn("segment", F.lit(1))

    feature_vector = array_to_vector(F.array(*scaled_features))
    # The features have low cardinality, so fit on distinct points weighted by count instead of on every student.
    weighted_points = materialize(
        students.groupBy(*_FEATURES).count().orderBy(*_FEATURES), "feature-points"
    )
    estimators = (
        KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=5e-3)
        for seed in range(num_runs)
    )
    fit_tasks = (
        partial(estimator.fit, weighted_points.withColumn("features", feature_vector))
        for estimator in estimators
    )
    best_model = min(
        run_concurrently(students.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_by_cluster = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    predictions = best_model.transform(students.withColumn("features", feature_vector))
    return predictions.select(
        *students.columns, segment_by_cluster[F.col("prediction")].alias("segment")
    )

"""Segment importers using k-means on the share of their lines in each tariff chapter."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.codes import chapter
from tidewaiter.sinks.scratch import checkpoint

NUM_SEGMENTS = 12
MAX_ITERATIONS = 2000

# Chapters are numbered 00 to 99.
NUM_CHAPTERS = 100


def build_importer_profiles(accepted: DataFrame) -> DataFrame:
    """Return each VAT number's `main_chapter` and `profile`, an array of line shares by chapter."""
    line_count = F.col("count")
    chapters = F.sequence(F.lit(0), F.lit(NUM_CHAPTERS - 1))
    return (
        accepted.filter(F.col("vat_no") != "")
        .groupBy("vat_no", chapter("hs_code").alias("chapter"))
        .count()
        .groupBy("vat_no")
        .agg(
            F.min_by("chapter", F.struct(-line_count, "chapter")).alias("main_chapter"),
            F.collect_list(F.struct(F.col("chapter").cast("int"), line_count)).alias(
                "counts"
            ),
            F.sum(line_count).alias("lines"),
        )
        .withColumn("counts", F.map_from_entries("counts"))
        .select(
            "vat_no",
            "main_chapter",
            F.transform(
                chapters,
                lambda n: F.zeroifnull(F.try_element_at("counts", n)) / F.col("lines"),
            ).alias("profile"),
        )
    )


def assign_segments(
    profiles: DataFrame, segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Run k-means to convergence and add each profile's cluster as `segment`."""
    features_df = checkpoint(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if features_df.select("profile").distinct().limit(2).count() < 2:
        return features_df.withColumn("segment", F.lit(0)).drop("features")
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="segment"
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the segments were still moving after {MAX_ITERATIONS} iterations"
        )
    return checkpoint(model.transform(features_df).drop("features"))


def compute_segment_centroids(assignments: DataFrame) -> DataFrame:
    """Return each segment's number of `importers` and its centroid (mean profile) as `centre`."""
    centroid = Summarizer.mean(array_to_vector(F.col("profile")))
    return assignments.groupBy("segment").agg(
        F.count("*").alias("importers"), vector_to_array(centroid).alias("centre")
    )


def with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each importer's segment and Euclidean `distance` from the segment centroid."""
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per segment, regardless of the number of importers.
    return assignments.join(F.broadcast(centroids), "segment").select(
        "vat_no", "main_chapter", "segment", distance.alias("distance")
    )

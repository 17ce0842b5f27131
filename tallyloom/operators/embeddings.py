"""Dense item vectors from the co-occurrence matrix, by distributed matrix factorization.

The pair counts ``n(x, y)`` form a sparse matrix with a row per item and a
column per following item.  Spark ML's alternating least squares factorizes it
with implicit-feedback weights (confidence ``1 + alpha * log1p(n)``), giving
each column y a *follower* vector and each row x a *leader* vector.  Two items
followed by similar predecessors get close follower vectors; two items
followed by similar neighbors get close leader vectors.  ALS shuffles factor
blocks between executors; neither the matrix nor the vocabulary is gathered
anywhere.

ALS needs integer ids.  They are dense, without a driver-side vocabulary:
items are hashed into a fixed number of buckets, numbered inside their bucket,
and offset by the sizes of the buckets before theirs (a table with one row per
bucket, so a proven small broadcast).
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.numbering import dense_ids
from tallyloom.session import written

def item_vectors(
    counts: DataFrame,
    dim: int = 16,
    iterations: int = 10,
    reg: float = 0.05,
    alpha: float = 5.0,
    seed: int = 7,
) -> DataFrame:
    """``(item, follower_vector, leader_vector)`` from ``(item, neighbor, n)`` pair counts.

    An item that never follows another has a null follower vector, and one
    that is never followed has a null leader vector.
    """
    # Both are read several times, and cost far more to make than to read.
    counts = written(counts.select("item", "neighbor", "n"), "pair-counts")
    names = counts.select(F.col("item").alias("name")).unionByName(counts.select(F.col("neighbor").alias("name")))
    ids = written(dense_ids(names, "name"), "item-numbers")
    src = ids.select(F.col("name").alias("item"), F.col("id").cast("int").alias("src"))
    dst = ids.select(F.col("name").alias("neighbor"), F.col("id").cast("int").alias("dst"))
    ratings = counts.join(src, "item").join(dst, "neighbor").select(
        "src", "dst", F.log1p(F.col("n").cast("double")).alias("w")
    )
    als = ALS(
        rank=dim,
        maxIter=iterations,
        regParam=reg,
        alpha=alpha,
        implicitPrefs=True,
        userCol="src",
        itemCol="dst",
        ratingCol="w",
        seed=seed,
        nonnegative=False,
        checkpointInterval=5,
    )
    model = als.fit(ratings)
    followers = model.itemFactors.select(F.col("id"), F.col("features").alias("follower_vector"))
    leaders = model.userFactors.select(F.col("id"), F.col("features").alias("leader_vector"))
    vectors = followers.join(leaders, "id", "full_outer")
    return ids.join(vectors, "id").select(F.col("name").alias("item"), "follower_vector", "leader_vector")

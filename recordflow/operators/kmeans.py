"""K-means on 2-d points to a Lloyd fixed point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import cut_lineage


def _assign(points: DataFrame, centres: list[tuple[float, float]], x: str, y: str) -> F.Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    cands = [
        F.struct(
            (F.pow(F.col(x) - F.lit(cx), 2) + F.pow(F.col(y) - F.lit(cy), 2)).alias("d"),
            F.lit(j).alias("j"),
        )
        for j, (cx, cy) in enumerate(centres)
    ]
    return F.array_min(F.array(*cands)).getField("j")


def _initial_centres(points: DataFrame, k: int, x: str, y: str, seed: int) -> list[tuple[float, float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=[x, y], outputCol="_v").transform(points.select(x, y))
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=20, initMode="k-means||").fit(vec)
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def kmeans(points: DataFrame, k: int, x: str = "x", y: str = "y", seed: int = 7, tolerance: float = 1e-9):
    """Cluster ``points`` into ``k`` non-empty segments.

    Starts from Spark ML's k-means|| centres and runs Lloyd rounds until no
    centre moves, so every centre is the mean of its members and every
    point is nearest (ties to the lower segment) to its own centre. Each
    round is one partial aggregate; only the ``k`` centres reach the driver.
    An empty segment is re-seeded with the point farthest from its centre.
    Returns ``(assignment DataFrame with column segment, centres list)``.
    """
    pts = cut_lineage(points)
    n = pts.count()
    if n < k:
        raise ValueError(f"{n} points cannot form {k} non-empty segments")
    centres = _initial_centres(pts, k, x, y, seed)
    while True:
        seg = _assign(pts, centres, x, y)
        stats = {
            r["segment"]: r
            for r in pts.select(seg.alias("segment"), x, y)
            .groupBy("segment")
            .agg(F.avg(x).alias("mx"), F.avg(y).alias("my"), F.count(F.lit(1)).alias("n"))
            .collect()
        }
        new = [(stats[j]["mx"], stats[j]["my"]) if j in stats else None for j in range(k)]
        for j in range(k):
            if new[j] is None:
                far = (
                    pts.withColumn("segment", seg)
                    .withColumn(
                        "_d",
                        F.pow(F.col(x) - F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("segment") + 1), 2)
                        + F.pow(F.col(y) - F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("segment") + 1), 2),
                    )
                    .orderBy(F.desc("_d"))
                    .select(x, y)
                    .first()
                )
                new[j] = (float(far[x]), float(far[y]))
        # Sums of distributed parts may differ in the last digits from round to round.
        moved = max(abs(a - b) for old, now in zip(centres, new, strict=True) for a, b in zip(old, now, strict=True))
        if moved <= tolerance:
            break
        centres = new
    return pts.withColumn("segment", _assign(pts, centres, x, y).cast("int")), centres

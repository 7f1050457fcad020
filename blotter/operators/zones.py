"""K-means zones over incident positions.

The repeatable fit is Lloyd's algorithm written as DataFrame aggregations:

* points are the distinct incident positions with a weight (their number of
  incidents), in integer micro-degrees ``x = round(lat * 1e6)``,
  ``y = round(lon * 1e6)``;
* the start centres are the k distinct points with the smallest MD5 of the
  text ``'x,y'``, so the start never depends on partitioning or row order;
* a round assigns every point to its nearest centre (ties to the lower zone
  id) and moves each centre to the weighted mean of its points. The sums are
  exact integers (64-bit when the totals provably fit, decimal otherwise),
  divided as doubles, so the result is the same on any cluster layout. A
  zone without points keeps its centre;
* it stops when no centre moves, or after ``max_rounds`` rounds.

The distinct points are spread over the cluster and checkpointed to the
shared folder before the rounds, which cuts their lineage. Each round is one
scan of the cached points; the k centres travel inside the query as literals
(k is a small, fixed bound), so nothing is joined or broadcast and only k
rows per round reach the driver. Several fits (a sweep over k) share every
scan.

:func:`unseeded_zone_fit` is the library k-means of Spark ML for comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.parsing import has_micro_degrees, micro_degrees
from blotter.session import ensure_checkpoint_dir

MICRO = 1e6

ZONES_SCHEMA = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lon", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def point_features(current: DataFrame) -> DataFrame:
    """One weighted point per distinct (lat, lon) of incidents with a position.

    ``weight`` counts the incidents at the point, so busy places weigh more;
    ``x``/``y`` are the integer micro-degrees the fit works in.
    """
    return (
        current.where(has_micro_degrees("lat", "lon"))
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("weight"))
        .select("lat", "lon", micro_degrees("lat").alias("x"), micro_degrees("lon").alias("y"), "weight")
    )


INF = float("inf")


def with_nearest_zone(
    df: DataFrame,
    fits: dict[int, Sequence[tuple[float, float]]],
    x: Column,
    y: Column,
    fit_col: str | None = None,
    zone_col: str = "zone_id",
    dist_col: str | None = None,
) -> DataFrame:
    """Add the nearest centre (ties to the lower zone id) and, optionally, its squared distance.

    ``fits`` maps a fit key to its centres. With one fit the centres are
    plain literals; with several, ``fit_col`` names the fit of each row and
    slot i reads the i-th centre of that fit from a literal array, so the
    projection holds one distance per slot (not per centre of every fit) and
    stays inside generated code. Distances are computed in a first
    projection and compared in a second, so each is evaluated once.
    """
    keys = list(fits)
    slots = max((len(c) for c in fits.values()), default=0)

    def slot_coord(i: int, axis: int) -> Column:
        if len(keys) == 1:
            c = fits[keys[0]]
            return F.lit(float(c[i][axis]) if i < len(c) else INF)
        values = [F.lit(float(fits[k][i][axis]) if i < len(fits[k]) else INF) for k in keys]
        idx = F.array_position(F.array(*[F.lit(k) for k in keys]), F.col(fit_col))
        return F.element_at(F.array(*values), idx.cast("int"))

    dists = []
    for i in range(slots):
        dx = x - slot_coord(i, 0)
        dy = y - slot_coord(i, 1)
        dists.append((dx * dx + dy * dy).alias(f"_d{i}"))
    staged = df.select("*", *dists)
    d = [F.col(f"_d{i}") for i in range(slots)]
    best = F.least(*d) if slots > 1 else d[0]
    nearest = F.array_position(F.array(*d), best) - F.lit(1)
    out = [F.col(c) for c in df.columns] + [nearest.cast("int").alias(zone_col)]
    if dist_col:
        out.append(best.alias(dist_col))
    return staged.select(*out)


def _xy(points: DataFrame) -> tuple[Column, Column]:
    return F.col("x").cast("double"), F.col("y").cast("double")


@dataclass
class ZoneModel:
    """Result of a zone fit: centres in micro-degrees, their sizes and the round history."""

    k: int
    centres: list[tuple[float, float]]
    sizes: list[int]
    rounds: list[tuple[int, list[tuple[float, float]], float]] = field(default_factory=list)

    def centre_rows(self) -> list[tuple[int, float, float]]:
        return [(i, cx / MICRO, cy / MICRO) for i, (cx, cy) in enumerate(self.centres)]

    def assign(self, df: DataFrame, x: Column, y: Column, zone_col: str = "zone_id") -> DataFrame:
        """``df`` with the zone of the nearest centre of this fit."""
        return with_nearest_zone(df, {0: self.centres}, x, y, zone_col=zone_col)

    def zones(self, spark: SparkSession) -> DataFrame:
        """``zone_id, center_lat, center_lon, n`` for every centre (n may be 0)."""
        rows = [(i, la, lo, int(n)) for (i, la, lo), n in zip(self.centre_rows(), self.sizes)]
        return spark.createDataFrame(rows, ZONES_SCHEMA)

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        return self.zones(spark).select("zone_id", "center_lat", "center_lon")


def start_centres(points: DataFrame, k: int) -> list[tuple[float, float]]:
    """The ``k`` distinct points with the smallest lowercase-hex MD5 of ``'x,y'``, in that order."""
    key = F.md5(F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string")))
    rows = (
        points.select("x", "y").distinct()
        .withColumn("_h", key)
        .orderBy("_h", "x", "y")
        .limit(k)
        .collect()
    )
    return [(float(r["x"]), float(r["y"])) for r in rows]


def _long_sums_are_exact(points: DataFrame) -> bool:
    """True when every weighted coordinate sum fits in a signed 64-bit integer."""
    r = points.agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("w"),
        F.coalesce(F.max(F.greatest(F.abs("x"), F.abs("y"))), F.lit(0)).alias("m"),
    ).first()
    return int(r["w"]) * int(r["m"]) < 2 ** 62


def _round_stats(points: DataFrame, fits: dict[int, list[tuple[float, float]]], exact_long: bool) -> dict:
    """One scan: per fit and zone, the weight, weighted sums and weighted squared distance."""
    x, y = _xy(points)
    w = F.col("weight")
    if len(fits) > 1:
        rows = points.select("x", "y", "weight", F.explode(F.array(*[F.lit(k) for k in fits])).alias("_fit"))
        fit_key = F.col("_fit")
    else:
        rows = points.select("x", "y", "weight")
        fit_key = F.lit(next(iter(fits)))
    zoned = with_nearest_zone(rows, fits, x, y, fit_col="_fit", dist_col="_dist")
    kind = "bigint" if exact_long else "decimal(38,0)"
    stats = (
        zoned.groupBy(fit_key.alias("fit"), F.col("zone_id"))
        .agg(
            F.sum(w).alias("sw"),
            F.sum(F.col("x").cast(kind) * w.cast(kind)).alias("sx"),
            F.sum(F.col("y").cast(kind) * w.cast(kind)).alias("sy"),
            F.sum(F.col("_dist") * w).alias("sd"),
        )
        .collect()
    )
    out: dict[int, dict[int, tuple]] = {key: {} for key in fits}
    for r in stats:
        out[r["fit"]][r["zone_id"]] = (int(r["sw"]), r["sx"], r["sy"], float(r["sd"]))
    return out


def fit_zones_many(points: DataFrame, ks: Sequence[int], max_rounds: int = 20) -> dict[int, ZoneModel]:
    """Run the repeatable fit for every k in ``ks``; all fits share each scan of the points.

    The start for k is the first k points of one MD5 ordering, so one
    ordered pass yields every start.
    """
    ks = sorted(set(int(k) for k in ks))
    # The rounds rescan the points many times: spread them evenly over the
    # cluster's cores, write them once to the shared checkpoint folder (a lost
    # executor then costs a re-read, not a re-parse of the incidents) and keep
    # that copy cached.
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    balanced = points.select("x", "y", "weight").repartition(spark.sparkContext.defaultParallelism)
    cached = balanced.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        starts = start_centres(cached, max(ks)) if ks else []
        exact_long = _long_sums_are_exact(cached) if starts else True
        active = {k: starts[:k] for k in ks if starts}
        models = {k: ZoneModel(k, [], []) for k in ks}
        for k in ks:
            if not starts:
                models[k] = ZoneModel(k, [], [])
        rnd = 0
        while active:
            stats = _round_stats(cached, active, exact_long)
            nxt = {}
            for k, centres in active.items():
                per_zone = stats[k]
                sizes = [per_zone.get(i, (0, 0, 0, 0.0))[0] for i in range(len(centres))]
                cost = sum(v[3] for v in per_zone.values())
                m = models[k]
                m.rounds.append((rnd, list(centres), cost))
                moved = []
                for i, c in enumerate(centres):
                    sw, sx, sy, _ = per_zone.get(i, (0, 0, 0, 0.0))
                    moved.append((float(sx) / float(sw), float(sy) / float(sw)) if sw > 0 else c)
                if rnd == max_rounds or moved == list(centres):
                    m.centres, m.sizes = list(centres), sizes
                else:
                    nxt[k] = moved
            active = nxt
            rnd += 1
        return models
    finally:
        cached.unpersist()


def fit_zones(points: DataFrame, k: int = 9, max_rounds: int = 20) -> ZoneModel:
    """The repeatable k-means fit on weighted micro-degree points (see module notes)."""
    return fit_zones_many(points, [k], max_rounds)[k]


def zone_cost(model: ZoneModel, points: DataFrame) -> DataFrame:
    """Within-zone sum of squared distances in square degrees, and the incidents summed.

    Each point takes its zone by the micro-degree rule of the fit; the distance
    uses the point's own degrees, weighted by its incidents.
    """
    return zone_costs({model.k: model}, points).select("cost", "points")


def _centre_lookup(models: dict[int, ZoneModel], fit: Column, zone: Column, axis: int) -> Column:
    """The centre coordinate in degrees of a fit's zone, from one literal list per fit."""
    pairs = []
    for k, m in models.items():
        pairs += [F.lit(k), F.array(*[F.lit(row[1 + axis]) for row in m.centre_rows()])]
    return F.element_at(F.element_at(F.create_map(*pairs), fit), zone + 1)


def zone_costs(models: dict[int, ZoneModel], points: DataFrame) -> DataFrame:
    """``k, zones, cost, points`` for several fits in one scan of the points.

    Each point takes its zone by the micro-degree rule of its fit; the
    distance to the centre uses the point's own degrees.
    """
    spark = points.sparkSession
    fits = {k: m for k, m in models.items() if m.centres}
    schema = "k int, zones int, cost double, points bigint"
    empty = [(k, len(m.centres), 0.0, 0) for k, m in models.items() if not m.centres]
    if not fits:
        return spark.createDataFrame(empty, schema)
    x, y = _xy(points)
    rows = points.select("lat", "lon", "x", "y", "weight")
    if len(fits) > 1:
        rows = rows.withColumn("_fit", F.explode(F.array(*[F.lit(k) for k in fits])))
    else:
        rows = rows.withColumn("_fit", F.lit(next(iter(fits))))
    zoned = with_nearest_zone(rows, {k: m.centres for k, m in fits.items()}, x, y, fit_col="_fit")
    clat, clon = (_centre_lookup(fits, F.col("_fit"), F.col("zone_id"), axis) for axis in (0, 1))
    dlat, dlon = F.col("lat") - clat, F.col("lon") - clon
    sizes = {k: len(m.centres) for k, m in fits.items()}
    out = (
        zoned.select("_fit", "weight", (dlat * dlat + dlon * dlon).alias("_d"))
        .groupBy(F.col("_fit").cast("int").alias("k"))
        .agg(F.sum(F.col("_d") * F.col("weight")).alias("cost"),
             F.sum("weight").cast("bigint").alias("points"))
        .withColumn("zones", F.element_at(F.create_map(*[F.lit(v) for kv in sizes.items() for v in kv]),
                                          F.col("k")).cast("int"))
        .select("k", "zones", "cost", "points")
    )
    if empty:
        out = out.unionByName(spark.createDataFrame(empty, schema))
    return out


def empty_cost(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(0.0, 0)], "cost double, points bigint")


def fit_history(model: ZoneModel, spark: SparkSession) -> DataFrame:
    """Centres and cost (micro-degrees squared) after every round; round 0 is the start."""
    rows = [
        (r, i, cx / MICRO, cy / MICRO, cost)
        for r, centres, cost in model.rounds
        for i, (cx, cy) in enumerate(centres)
    ]
    return spark.createDataFrame(
        rows, "round_no int, zone_id int, center_lat double, center_lon double, cost double"
    )


def densest_zones(zones: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` non-empty zones with the most incidents; ties to the lower zone id."""
    return zones.where(F.col("n") > 0).orderBy(F.col("n").desc(), F.col("zone_id").asc()).limit(top)


def sparsest_zones(zones: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` non-empty zones with the fewest incidents; ties to the lower zone id."""
    return zones.where(F.col("n") > 0).orderBy(F.col("n").asc(), F.col("zone_id").asc()).limit(top)


def _micro_xy() -> tuple[Column, Column]:
    return micro_degrees("lat").cast("double"), micro_degrees("lon").cast("double")


def assign_zones(current: DataFrame, model: ZoneModel) -> DataFrame:
    """``incident_id, zone_id`` for every incident with a position (nearest centre, ties lower id)."""
    located = current.where(has_micro_degrees("lat", "lon")).select("incident_id", "lat", "lon")
    if not model.centres:
        return located.select("incident_id", F.lit(None).cast("int").alias("zone_id")).limit(0)
    x, y = _micro_xy()
    return model.assign(located, x, y).select("incident_id", "zone_id")


def zone_sizes(assigned: DataFrame) -> DataFrame:
    """Incidents per zone; zones without incidents are absent."""
    return assigned.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"))


def attach_centers(sizes: DataFrame, centres: DataFrame) -> DataFrame:
    """Inner match of zone sizes with zone centres on ``zone_id``.

    The centre table has one row per zone (k rows), a fixed small bound, so it
    is broadcast and the sizes never shuffle.
    """
    return sizes.join(F.broadcast(centres), "zone_id", "inner").select(
        "zone_id", "center_lat", "center_lon", "n"
    )


def points_with_zones(current: DataFrame, model: ZoneModel) -> DataFrame:
    """Every located incident with its own zone and that zone's centre: one row per incident."""
    located = current.where(has_micro_degrees("lat", "lon")).select("incident_id", "lat", "lon")
    if not model.centres:
        return located.select(
            "incident_id", "lat", "lon", F.lit(None).cast("int").alias("zone_id"),
            F.lit(None).cast("double").alias("center_lat"), F.lit(None).cast("double").alias("center_lon"),
        ).limit(0)
    x, y = _micro_xy()
    lats = F.array(*[F.lit(la) for _, la, _ in model.centre_rows()])
    lons = F.array(*[F.lit(lo) for _, _, lo in model.centre_rows()])
    return model.assign(located, x, y).select(
        "incident_id", "lat", "lon", "zone_id",
        F.element_at(lats, F.col("zone_id") + 1).alias("center_lat"),
        F.element_at(lons, F.col("zone_id") + 1).alias("center_lon"),
    )


def unseeded_zone_fit(points: DataFrame, k: int = 9, max_iter: int = 20) -> DataFrame:
    """Spark ML k-means in plain degrees, weighted by incidents, with no fixed seed.

    Returns ``zone_id, center_lat, center_lon, n, cost``: n counts the incidents
    whose nearest centre (Euclidean in degrees, ties to the lower id) it is, and
    cost is the within-zone sum of squares of these centres.
    """
    import random

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = points.sparkSession
    schema = "zone_id int, center_lat double, center_lon double, n bigint, cost double"
    cached = points.select("lat", "lon", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if cached.limit(1).count() == 0:
            return spark.createDataFrame([], schema)
        feats = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(cached)
        km = KMeans(k=k, maxIter=max_iter, weightCol="weight", featuresCol="features",
                    seed=random.randrange(1 << 31))
        model = km.fit(feats)
        centres = []
        for c in model.clusterCenters():
            pair = (float(c[0]), float(c[1]))
            if pair not in centres:
                centres.append(pair)
        lat, lon = F.col("lat"), F.col("lon")
        cands = [
            F.struct((((lat - F.lit(a)) * (lat - F.lit(a))) + ((lon - F.lit(b)) * (lon - F.lit(b)))).alias("d"),
                     F.lit(i).alias("zone_id"))
            for i, (a, b) in enumerate(centres)
        ]
        best = F.array_min(F.array(*cands))
        stats = (
            cached.select(best.alias("b"), "weight")
            .groupBy(F.col("b.zone_id").alias("zone_id"))
            .agg(F.sum("weight").alias("n"), F.sum(F.col("b.d") * F.col("weight")).alias("cost"))
            .collect()
        )
        sizes = {r["zone_id"]: int(r["n"]) for r in stats}
        cost = float(sum(r["cost"] for r in stats))
        rows = [(i, a, b, sizes.get(i, 0), cost) for i, (a, b) in enumerate(centres)]
        return spark.createDataFrame(rows, schema)
    finally:
        cached.unpersist()


def sampled_zone_fit(
    points: DataFrame, fraction: float = 0.1, seed: int = 7, k: int = 9, max_rounds: int = 20
) -> tuple[ZoneModel, DataFrame]:
    """Fit the zones on a sample of the positions, then size them on all incidents.

    ``points`` are those of :func:`point_features`, stored or cached since they
    are read twice. A hash of the position and ``seed`` decides what is in the
    sample, so it is the same on any cluster layout. Returns the model and
    ``zone_id, center_lat, center_lon, n, cost, sample_points``, where
    ``sample_points`` counts the incidents at sampled positions.
    """
    spark = points.sparkSession
    schema = "zone_id int, center_lat double, center_lon double, n bigint, cost double, sample_points bigint"
    draw = F.pmod(F.xxhash64("x", "y", F.lit(seed)), F.lit(1_000_000))
    model = fit_zones(points.where(draw < F.lit(round(fraction * 1_000_000))), k, max_rounds)
    if not model.centres:
        return model, spark.createDataFrame([], schema)
    lat, lon = (_centre_lookup({k: model}, F.lit(k), F.col("zone_id"), axis) for axis in (0, 1))
    off_lat, off_lon = F.col("lat") - lat, F.col("lon") - lon
    zoned = model.assign(points, *_xy(points)).select("zone_id", "weight", (off_lat * off_lat + off_lon * off_lon).alias("_d"))
    found = zoned.groupBy("zone_id").agg(F.sum("weight").alias("n"), F.sum(F.col("_d") * F.col("weight")).alias("cost")).collect()
    sizes, cost = {r["zone_id"]: r["n"] for r in found}, float(sum(r["cost"] for r in found))
    rows = [(i, la, lo, sizes.get(i, 0), cost, sum(model.sizes)) for i, la, lo in model.centre_rows()]
    return model, spark.createDataFrame(rows, schema)

"""Airport features: traffic, importance tiers, points, clusters, routes.

All fitted airport state (tiers, points, centres, route distances) is keyed by
airport name, coordinate or route, so it is bounded by the airport code lists
rather than by the number of flights. Fact rows only ever meet that state
through size-checked broadcast joins.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroprism.functions.geo import add_geodesic_km
from aeroprism.functions.text import same_value_flag
from aeroprism.operators.joins import bounded_broadcast
from aeroprism.session import persist

ORIGIN_NAME, DEST_NAME = "ORIGIN_AIRPORT_NORMALIZED", "DESTINATION_AIRPORT_NORMALIZED"
LARGE_RANKS, MEDIUM_RANKS = 20, 100


def airport_traffic(flights: DataFrame, origin: str = ORIGIN_NAME,
                    dest: str = DEST_NAME) -> DataFrame:
    """Departures, arrivals and their sum per airport name, from one scan.

    Each flight contributes one departure and one arrival row; partial
    aggregation combines them before the shuffle, so a hub airport that holds
    a large share of the flights costs no more than any other name.
    """
    ends = flights.select(F.explode(F.array(
        F.struct(F.col(origin).alias("airport_name"), F.lit(1).alias("dep")),
        F.struct(F.col(dest).alias("airport_name"), F.lit(0).alias("dep")),
    )).alias("e")).select("e.airport_name", "e.dep")
    return (ends.where(F.col("airport_name").isNotNull())
                .groupBy("airport_name")
                .agg(F.sum("dep").cast("long").alias("departures"),
                     F.sum(1 - F.col("dep")).cast("long").alias("arrivals"))
                .withColumn("traffic", F.col("departures") + F.col("arrivals")))


def airport_importance(traffic: DataFrame) -> DataFrame:
    """Rank names by traffic (ties by name) and label large / medium / small.

    The window has no partition key, but it runs over one row per airport
    name, which the code lists bound.
    """
    w = Window.orderBy(F.col("traffic").desc(), F.col("airport_name").asc())
    ranked = traffic.withColumn("importance_rank", F.row_number().over(w).cast("int"))
    tier = (F.when(F.col("importance_rank") <= LARGE_RANKS, "large")
             .when(F.col("importance_rank") <= MEDIUM_RANKS, "medium")
             .otherwise("small"))
    return ranked.select("airport_name", "traffic", "importance_rank", tier.alias("tier"))


def airport_point_candidates(cleaned: DataFrame, fills: dict) -> DataFrame:
    """(airport_name, latitude, longitude, imputed, role) for both flight ends.

    ``fills`` are the imputer's coordinate fill values; a candidate is imputed
    when either of its coordinates was null before imputation.
    """
    def end(name, lat, lon, role):
        return F.struct(
            F.coalesce(F.col(name), F.lit("UNKNOWN")).alias("airport_name"),
            F.coalesce(F.col(lat), F.lit(fills.get(lat)).cast("double")).alias("latitude"),
            F.coalesce(F.col(lon), F.lit(fills.get(lon)).cast("double")).alias("longitude"),
            (F.col(lat).isNull() | F.col(lon).isNull()).alias("imputed"),
            F.lit(role).alias("role"))
    return (cleaned.select(F.explode(F.array(
                end(ORIGIN_NAME, "ORIGIN_LAT", "ORIGIN_LON", 0),
                end(DEST_NAME, "DEST_LAT", "DEST_LON", 1))).alias("c"))
                   .select("c.*"))


def distinct_airport_points(candidates: DataFrame) -> DataFrame:
    """One point per name: real before imputed, origin before destination,
    then smaller latitude and longitude. ``min`` of a struct is a partial
    aggregate, so no name's flights gather in one task."""
    best = F.min(F.struct("imputed", "role", "latitude", "longitude"))
    return (candidates.groupBy("airport_name").agg(best.alias("b"))
                      .select("airport_name", "b.latitude", "b.longitude", "b.imputed"))


def _nearest(lat, lon, centres):
    arr = F.array(*[F.struct(F.lit(int(i)).alias("id"), F.lit(float(a)).alias("lat"),
                             F.lit(float(b)).alias("lon")) for i, a, b in sorted(centres)])
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    start = F.struct(F.lit(-1).alias("id"), F.lit(float("inf")).alias("d"))

    def step(acc, c):
        d = (la - c["lat"]) * (la - c["lat"]) + (lo - c["lon"]) * (lo - c["lon"])
        better = d < acc["d"]
        return F.struct(F.when(better, c["id"]).otherwise(acc["id"]).alias("id"),
                        F.when(better, d).otherwise(acc["d"]).alias("d"))
    return F.aggregate(arr, start, step)


def nearest_centre(lat, lon, centres: list[tuple[int, float, float]]):
    """Column: id of the nearest centre (Euclidean in degrees), ties to the smaller id.

    ``centres`` is fitted state (a bounded list), inlined as a literal array.
    """
    return _nearest(lat, lon, centres)["id"]


def fit_airport_clusters(points: DataFrame, k: int = 100, seed: int = 42,
                         max_iter: int = 100):
    """k-means centres over (latitude, longitude) points, renumbered by position.

    MLlib's KMeans gives the starting centres; Lloyd rounds then run to an
    exact fixed point, re-seeding any empty cluster at the point farthest
    from its centre, as long as a point lies off its centre. Returns [(cluster_id, centre_lat, centre_lon)] ordered by
    (lat, lon), i.e. fitted state of k rows.
    """
    pts = points.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).persist()
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features")
    model = km.fit(vec)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    while len(centres) < k:
        centres.append((len(centres), centres[-1][1], centres[-1][2]))
    settled = False
    while not settled:
        assigned = pts.withColumn("cid", nearest_centre("lat", "lon", centres))
        means = {r["cid"]: (r["mlat"], r["mlon"]) for r in assigned.groupBy("cid").agg(
            F.avg("lat").alias("mlat"), F.avg("lon").alias("mlon")).collect()}
        new = []
        empty = [i for i, _, _ in centres if i not in means]
        for i, a, b in centres:
            new.append((i, *means[i]) if i in means else (i, a, b))
        far = []
        if empty:
            far = (pts.withColumn("d", _nearest("lat", "lon", centres)["d"]).where("d > 0")
                      .orderBy(F.col("d").desc(), "lat", "lon").limit(len(empty)).collect())
            for idx, row in zip(empty, far):
                new[idx] = (idx, row["lat"], row["lon"])
        moved = max(abs(a - c) + abs(b - d) for (_, a, b), (_, c, d) in zip(centres, new))
        centres = new
        settled = moved <= 1e-12 and not far
    pts.unpersist()
    ordered = sorted(((a, b) for _, a, b in centres))
    return [(i, a, b) for i, (a, b) in enumerate(ordered)]


def cluster_table(spark: SparkSession, centres, points: DataFrame | None = None) -> DataFrame:
    """(cluster_id, centre_lat, centre_lon, n_points) with member counts of ``points``."""
    schema = T.StructType([T.StructField("cluster_id", T.IntegerType()),
                           T.StructField("centre_lat", T.DoubleType()),
                           T.StructField("centre_lon", T.DoubleType())])
    table = spark.createDataFrame([(int(i), a, b) for i, a, b in centres], schema)
    if points is None:
        return table
    counts = (points.withColumn("cluster_id", nearest_centre("latitude", "longitude", centres))
                    .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points")))
    return (table.join(counts, "cluster_id", "left")
                 .withColumn("n_points", F.coalesce("n_points", F.lit(0)).cast("long")))


def route_table(imputed: DataFrame, centres=None) -> DataFrame:
    """One row per distinct (origin code, destination code) route.

    Carries the flight count, both coordinate pairs and the WGS-84 distance;
    with ``centres`` also both ends' cluster ids. The distance is computed
    once per route and the nearest centre once per distinct point, never per
    flight.
    """
    routes = (imputed.groupBy(F.col("ORIGIN_AIRPORT_CODE").alias("origin_code"),
                              F.col("DESTINATION_AIRPORT_CODE").alias("dest_code"))
                     .agg(F.count(F.lit(1)).alias("flights"),
                          F.min("ORIGIN_LAT").alias("o_lat"), F.min("ORIGIN_LON").alias("o_lon"),
                          F.min("DEST_LAT").alias("d_lat"), F.min("DEST_LON").alias("d_lon")))
    routes = add_geodesic_km(routes, "o_lat", "o_lon", "d_lat", "d_lon", "distance_km")
    if centres is None:
        return routes
    # Written once, so that neither the points nor the joins below group the flights again.
    routes = persist(routes, imputed.sparkSession, "routes")
    points = (routes.select(F.col("o_lat").alias("lat"), F.col("o_lon").alias("lon"))
              .union(routes.select("d_lat", "d_lon")).distinct()
              .withColumn("cid", nearest_centre("lat", "lon", centres)))
    pts = bounded_broadcast(persist(points, imputed.sparkSession, "route-points"))
    o = pts.select(F.col("lat").alias("_ola"), F.col("lon").alias("_olo"),
                   F.col("cid").alias("origin_cluster"))
    d = pts.select(F.col("lat").alias("_dla"), F.col("lon").alias("_dlo"),
                   F.col("cid").alias("dest_cluster"))
    routes = routes.join(o, (routes["o_lat"].eqNullSafe(o["_ola"]))
                         & (routes["o_lon"].eqNullSafe(o["_olo"])), "left")
    routes = routes.join(d, (routes["d_lat"].eqNullSafe(d["_dla"]))
                         & (routes["d_lon"].eqNullSafe(d["_dlo"])), "left")
    return routes.drop("_ola", "_olo", "_dla", "_dlo")


def route_distance_km(imputed: DataFrame) -> DataFrame:
    return route_table(imputed).select("origin_code", "dest_code", "flights", "distance_km")


def add_airport_features(imputed: DataFrame, centres, tiers: DataFrame) -> DataFrame:
    """Clusters, tiers, route distance, upper-cased states and SAME_STATE.

    Route-level values are computed on the route table and broadcast back
    (size-checked); tiers come from a broadcast join on the airport name.
    """
    routes = bounded_broadcast(route_table(imputed, centres).select(
        F.col("origin_code").alias("_oc"), F.col("dest_code").alias("_dc"),
        F.col("origin_cluster").cast("int").alias("ORIGIN_CLUSTER"),
        F.col("dest_cluster").cast("int").alias("DEST_CLUSTER"),
        F.col("distance_km").alias("DISTANCE_KM")))
    out = imputed.join(routes, (imputed["ORIGIN_AIRPORT_CODE"] == routes["_oc"])
                       & (imputed["DESTINATION_AIRPORT_CODE"] == routes["_dc"]), "left")
    out = out.drop("_oc", "_dc")
    return add_tiers_and_states(out, tiers)


def add_tiers_and_states(flights: DataFrame, tiers: DataFrame) -> DataFrame:
    tier = bounded_broadcast(tiers.select("airport_name", "tier"))
    o = tier.select(F.col("airport_name").alias("_on"), F.col("tier").alias("_ot"))
    d = tier.select(F.col("airport_name").alias("_dn"), F.col("tier").alias("_dt"))
    out = flights.join(o, flights[ORIGIN_NAME] == o["_on"], "left")
    out = out.join(d, out[DEST_NAME] == d["_dn"], "left")
    out = out.withColumns({
        "ORIGIN_IMPORTANCE": F.coalesce("_ot", F.lit("small")),
        "DEST_IMPORTANCE": F.coalesce("_dt", F.lit("small")),
        "ORIGIN_STATE": F.upper("ORIGIN_STATE"),
        "DESTINATION_STATE": F.upper("DESTINATION_STATE"),
    }).drop("_on", "_ot", "_dn", "_dt")
    return out.withColumn("SAME_STATE", same_value_flag("ORIGIN_STATE", "DESTINATION_STATE"))

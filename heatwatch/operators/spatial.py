"""Exact spatial searches between stations: k nearest neighbours and linked heat clusters.

Stations are placed on the sphere as 3D points and bucketed into a cubic grid. A search joins a
point only with the points of nearby cells, so the work grows with local density, never with the
square of the number of stations. Great-circle distance d and chord length c satisfy
c = 2R sin(d / 2R) <= d, so a cube of cells that provably contains every point within chord c
contains every station within distance d: the grid search is exact, not approximate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.numeric import EARTH_RADIUS_KM, great_circle_km
from heatwatch.functions.parsing import is_number, parse_decimal
from heatwatch.operators.cleaning import CLEAN_READINGS_SQL
from heatwatch.operators.episodes import HEATWAVE_DAYS_SQL
from heatwatch.operators.graph import connected_components
from heatwatch.sources.workspace import stored

NEIGHBOURS_K = 3
LEAST_CELL_KM = 1.0
# Factor by which the cells of the neighbour search widen from one pass to the next.
GROWTH = 4
CLUSTER_LINK_KM = 50.0
GRID_STEP = 0.25
GRID_REACH_KM = 100.0
# A station less than a millimetre from a grid point is on it.
ON_POINT_KM = 1e-6


def _xyz(lat: str = "lat", lon: str = "lon") -> list[F.Column]:
    p, lmb = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return [(r * F.cos(p) * F.cos(lmb)).alias("x"), (r * F.cos(p) * F.sin(lmb)).alias("y"), (r * F.sin(p)).alias("z")]


def with_cells(points: DataFrame, cell_km: float) -> DataFrame:
    """Add x, y, z (km) and the integer grid cell cx, cy, cz of side cell_km."""
    with_xyz = points.select("*", *_xyz())
    return with_xyz.select(
        "*",
        *[F.floor(F.col(a) / F.lit(cell_km)).cast("long").alias(f"c{a}") for a in ("x", "y", "z")],
    )


def _offsets(radius: int) -> F.Column:
    rng = list(range(-radius, radius + 1))
    return F.explode(F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a in rng for b in rng for c in rng]))


def _chord_to_distance(chord_km: F.Column) -> F.Column:
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), chord_km / F.lit(2 * EARTH_RADIUS_KM)))


def _cube_clearance_km(radius: int, cell_km: float) -> F.Column:
    """Great-circle distance below which every point lies inside the searched cube of cells."""
    faces = []
    for a in ("x", "y", "z"):
        lo = (F.col(f"c{a}") - F.lit(radius)) * F.lit(cell_km)
        hi = (F.col(f"c{a}") + F.lit(radius + 1)) * F.lit(cell_km)
        faces += [F.col(a) - lo, hi - F.col(a)]
    return _chord_to_distance(F.least(*faces))


def _spacing_km(places: DataFrame, k: int) -> float:
    """Side of a square that holds about k stations, if they fill the area between the outermost ones evenly."""
    n, south, north, west, east = places.agg(F.count("*"), F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    if not n:
        return LEAST_CELL_KM
    degree = math.radians(1) * EARTH_RADIUS_KM
    width = (east - west) * math.cos(math.radians((south + north) / 2))
    return max(LEAST_CELL_KM, degree * math.sqrt((north - south) * width * k / n))


def station_neighbours(stations: DataFrame, k: int = NEIGHBOURS_K, cell_km: float | None = None) -> DataFrame:
    """The k nearest other stations of each station with coordinates; ties by smaller neighbour_id.

    Each pass probes the 27 cells around a station on a grid whose cells grow GROWTH-fold in size
    from cell_km, by default about as wide as k stations need. After a pass a station is settled when
    it has k candidates and the k-th lies strictly closer than anything outside the probed cube; only unsettled stations take part in
    the next, coarser pass. Once a cell is as wide as the sphere every station is a candidate, so
    the loop always ends with the exact answer, after at most log4(2R / cell_km) + 1 passes. The
    probe stays at 27 cells per station whatever the pass, so isolated stations never multiply
    the work.
    """
    base = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("station_id", "lat", "lon")
    pending = base
    settled: list[DataFrame] = []
    size = cell_km or _spacing_km(base, k)
    while True:
        last = size >= 2 * EARTH_RADIUS_KM
        pts = with_cells(pending, size)
        others = with_cells(base, size).select(
            F.col("station_id").alias("neighbour_id"),
            F.col("lat").alias("n_lat"),
            F.col("lon").alias("n_lon"),
            F.col("cx").alias("n_cx"),
            F.col("cy").alias("n_cy"),
            F.col("cz").alias("n_cz"),
        )
        probe = pts.select("*", _offsets(1).alias("o")).select(
            "station_id",
            "lat",
            "lon",
            "x",
            "y",
            "z",
            "cx",
            "cy",
            "cz",
            (F.col("cx") + F.col("o")[0]).alias("n_cx"),
            (F.col("cy") + F.col("o")[1]).alias("n_cy"),
            (F.col("cz") + F.col("o")[2]).alias("n_cz"),
        )
        cand = probe.join(others, ["n_cx", "n_cy", "n_cz"], "inner").where(F.col("neighbour_id") != F.col("station_id"))
        cand = cand.select(
            "station_id",
            "neighbour_id",
            great_circle_km(F.col("lat"), F.col("lon"), F.col("n_lat"), F.col("n_lon")).alias("distance_km"),
            _cube_clearance_km(1, size).alias("clearance_km"),
        )
        w = Window.partitionBy("station_id").orderBy("distance_km", "neighbour_id")
        ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        status = ranked.groupBy("station_id").agg(
            F.count(F.lit(1)).alias("n"), F.max("distance_km").alias("kth"), F.first("clearance_km").alias("clear")
        )
        done_ids = stored(
            status.where(F.lit(last) | ((F.col("n") >= k) & (F.col("kth") < F.col("clear")))).select("station_id"),
            "settled",
        )
        settled.append(ranked.join(done_ids, "station_id", "left_semi").select("station_id", "neighbour_id", "rank", "distance_km"))
        pending = stored(pending.join(done_ids, "station_id", "left_anti"), "pending")
        if last or pending.limit(1).count() == 0:
            break
        size = size * GROWTH
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("station_id", "neighbour_id", F.col("rank").cast("int").alias("rank"), "distance_km")


def _link_pairs(points: DataFrame, link_km: float, group: str) -> DataFrame:
    """Pairs (a < b) of points in the same group at most link_km apart, via neighbouring cells."""
    cell_km = 2 * EARTH_RADIUS_KM * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    cells = with_cells(points, cell_km)
    probe = cells.select("*", _offsets(1).alias("o")).select(
        group,
        F.col("station_id").alias("a"),
        F.col("lat").alias("a_lat"),
        F.col("lon").alias("a_lon"),
        (F.col("cx") + F.col("o")[0]).alias("cx"),
        (F.col("cy") + F.col("o")[1]).alias("cy"),
        (F.col("cz") + F.col("o")[2]).alias("cz"),
    )
    target = cells.select(group, F.col("station_id").alias("b"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), "cx", "cy", "cz")
    pairs = probe.join(target, [group, "cx", "cy", "cz"], "inner").where(F.col("a") < F.col("b"))
    return pairs.where(great_circle_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= link_km).select(group, "a", "b")


def heat_cluster_components(heat_days: DataFrame, stations: DataFrame, link_km: float = CLUSTER_LINK_KM) -> DataFrame:
    """Connected groups of heatwave stations per date, linked when at most link_km apart.

    Links come from the grid join; a node of the graph is a station on a date. component_id is the
    smallest station_id of the component.
    """
    coords = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("station_id", "lat", "lon")
    nodes = heat_days.select("date", "station_id").distinct().join(coords, "station_id", "inner")
    ends = [F.struct("date", F.col(c).alias("station_id")).alias(c) for c in ("a", "b")]
    found = connected_components(_link_pairs(nodes, link_km, "date").select(*ends))
    linked = found.select("node.date", "node.station_id", F.col("component.station_id").alias("component_id"))
    size = F.count(F.lit(1)).over(Window.partitionBy("date", "component_id"))
    return (
        nodes.select("date", "station_id")
        .join(linked, ["date", "station_id"], "left")
        .select("date", "station_id", F.coalesce("component_id", "station_id").alias("component_id"))
        .withColumn("component_size", size)
    )


def _grid_points(lat: F.Column, lon: F.Column, reach_km: float, step: float) -> F.Column:
    """array<struct<lat, lon>> of all grid points within reach_km of a place, and some just beyond.

    Row by row of the grid: the reach there is a span of longitudes, which may cross the 180th meridian
    or, near a pole, go all round.
    """
    angle = reach_km / EARTH_RADIUS_KM
    rows = F.sequence(
        F.greatest(F.ceil((lat - math.degrees(angle)) / step) - 1, F.lit(math.ceil(-90 / step))),
        F.least(F.floor((lat + math.degrees(angle)) / step) + 1, F.lit(math.floor(90 / step))),
    )

    def points(row: F.Column) -> F.Column:
        here, there = F.radians(lat), F.radians(row * step)
        span = (math.cos(angle) - F.sin(here) * F.sin(there)) / (F.cos(here) * F.cos(there))
        half = F.degrees(F.acos(F.least(F.greatest(span, F.lit(-1.0)), F.lit(1.0))))
        parts = []
        for turn in (-360, 0, 360):
            low = F.greatest(F.ceil((lon + turn - half) / step) - 1, F.lit(math.ceil(-180 / step)))
            high = F.least(F.floor((lon + turn + half) / step) + 1, F.lit(math.ceil(180 / step) - 1))
            parts.append(F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>")))
        columns = F.array_distinct(F.concat(*parts))
        return F.transform(columns, lambda column: F.struct((row * step).alias("lat"), (column * step).alias("lon")))

    return F.flatten(F.transform(rows, points))


def heat_map_grid(clean: DataFrame, step: float = GRID_STEP, reach_km: float = GRID_REACH_KM) -> DataFrame:
    """Daily maximum temperatures between stations, on the multiples of `step` degrees.

    A grid point's tx_c is the mean over the stations of the date within reach_km, weighted by the
    inverse square of their distance; stations on the point itself count alone. A station has one
    value a date, its largest tx_c, and one place, the smallest LAT and LON it was reported at. Distances are
    worked out once for each place.
    """
    lat, lon = parse_decimal("LAT"), parse_decimal("LON")
    placed = clean.select("station_id", F.to_date("timestamp").alias("date"), "tx_c", F.struct(lat.alias("lat"), lon.alias("lon")).alias("place"))
    placed = placed.where(F.col("date").isNotNull() & is_number("tx_c") & F.col("place.lat").between(-90, 90) & F.col("place.lon").between(-180, 180))
    days = stored(placed.groupBy("station_id", "date").agg(F.max("tx_c").alias("value"), F.min("place").alias("place")), "placed-days")
    places = days.select("place").distinct()
    points = places.select("place", F.explode(_grid_points(F.col("place.lat"), F.col("place.lon"), reach_km, step)).alias("point"))
    km = great_circle_km(F.col("place.lat"), F.col("place.lon"), F.col("point.lat"), F.col("point.lon"))
    points = points.select("place", "point.lat", "point.lon", km.alias("km")).where(F.col("km") <= reach_km)
    near = days.join(points, "place").select("date", "value", "lat", "lon", "km")
    on_it = F.col("km") < ON_POINT_KM
    weight = F.when(~on_it, 1 / (F.col("km") * F.col("km")))
    return near.groupBy("date", "lat", "lon").agg(
        F.coalesce(F.avg(F.when(on_it, F.col("value"))), F.sum(F.col("value") * weight) / F.sum(weight)).alias("tx_c"),
        F.count("*").alias("nb_stations"),
    )


# Reference SQL (DuckDB dialect) for the spatial queries, over views stations, hourly_raw, network_hourly and
# heat_thresholds. They compare every pair of stations (of a date), which states the result
# plainly but grows with the square of the stations: a check, not a plan for large data.
def _haversine_sql(a: str, b: str) -> str:
    return (
        f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians({b}.lat) - radians({a}.lat)) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin((radians({b}.lon) - radians({a}.lon)) / 2), 2))))"
    )


STATION_NEIGHBOURS_SQL = f"""
WITH s AS (SELECT station_id, lat, lon FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL),
p AS (
  SELECT a.station_id, b.station_id AS neighbour_id, {_haversine_sql("a", "b")} AS distance_km
  FROM s a JOIN s b ON a.station_id <> b.station_id
)
SELECT station_id, neighbour_id, CAST(rnk AS INTEGER) AS "rank", distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id) AS rnk FROM p)
WHERE rnk <= 3
"""

HEAT_CLUSTER_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS (
  SELECT DISTINCT h."date", h.station_id, s.lat, s.lon
  FROM ({HEATWAVE_DAYS_SQL}) h JOIN stations s ON s.station_id = h.station_id
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
),
edges AS (
  SELECT a."date", a.station_id AS x, b.station_id AS y
  FROM nodes a JOIN nodes b ON a."date" = b."date" AND a.station_id <> b.station_id
  WHERE {_haversine_sql("a", "b")} <= 50.0
),
reach("date", station_id, label) AS (
  SELECT "date", station_id, station_id FROM nodes
  UNION
  SELECT e."date", e.y, r.label FROM reach r JOIN edges e ON e."date" = r."date" AND e.x = r.station_id
),
comp AS (SELECT "date", station_id, min(label) AS component_id FROM reach GROUP BY "date", station_id)
SELECT "date", station_id, component_id,
       CAST(count(*) OVER (PARTITION BY "date", component_id) AS BIGINT) AS component_size
FROM comp
"""

_NUMBER_SQL = r"CASE WHEN regexp_full_match({0}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(trim({0}) AS DOUBLE) END"

HEAT_MAP_GRID_SQL = f"""
WITH r AS (
  SELECT station_id, CAST("timestamp" AS DATE) AS "date", tx_c, {_NUMBER_SQL.format("LAT")} AS lat, {_NUMBER_SQL.format("LON")} AS lon
  FROM ({CLEAN_READINGS_SQL.replace("hourly_raw", "network_hourly")}) WHERE "timestamp" IS NOT NULL AND NOT isnan(tx_c)
),
d AS (
  SELECT station_id, "date", max(tx_c) AS v, min({{'lat': lat, 'lon': lon}}) AS p
  FROM r WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY station_id, "date"
),
a AS (SELECT DISTINCT p, p.lat AS lat, p.lon AS lon FROM d),
b AS (SELECT i * 0.25::DOUBLE AS lat, j * 0.25::DOUBLE AS lon FROM range(-360, 361) x(i), range(-720, 720) y(j)),
near AS (
  SELECT a.p, b.lat, b.lon, {_haversine_sql("a", "b")} AS km FROM a JOIN b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
  WHERE km <= 100
)
SELECT "date", near.lat, near.lon,
       coalesce(avg(v) FILTER (WHERE km < 1e-6), sum(v / (km * km)) FILTER (WHERE km >= 1e-6) / sum(1 / (km * km)) FILTER (WHERE km >= 1e-6)) AS tx_c,
       count(*) AS nb_stations
FROM d JOIN near USING (p) GROUP BY "date", near.lat, near.lon
"""

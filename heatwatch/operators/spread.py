"""How heat moves: hot spells that reach one department after another, and hot areas followed over the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.operators.episodes import MIN_EPISODE_DAYS, number_runs, with_valid_threshold
from heatwatch.operators.graph import connected_components
from heatwatch.operators.spatial import GRID_STEP
from heatwatch.sources.workspace import stored

LINK_DAYS = 3
AREA_MIN_C = 35.0


def local_hot_spells(day_values: DataFrame, thresholds: DataFrame, min_days: int = MIN_EPISODE_DAYS) -> DataFrame:
    """Runs of dates on which at least half of a department's stations reach its day threshold.

    day_values are those of daily.station_day_values; stations without a value on a date don't count then.
    """
    reached = with_valid_threshold(day_values.where("day_c is not null"), thresholds)
    dates = reached.groupBy("departement", "date").agg(F.count("*").alias("n"), F.count_if(F.col("day_c") >= F.col("limit.day_min_c")).alias("hot"))
    runs = number_runs(dates.where("2 * hot >= n"), ["departement"])
    spells = runs.groupBy("departement", "run_id").agg(F.min("date").alias("date_debut"), F.max("date").alias("date_fin"), F.count("*").alias("days"))
    return spells.where(F.col("days") >= min_days).select("departement", "date_debut", "date_fin")


def hot_spell_propagation(spells: DataFrame, neighbours: DataFrame, link_days: int = LINK_DAYS) -> DataFrame:
    """Local spells with the hot spell they belong to, and when and from where it reached each department.

    Local spells of neighbouring departments that begin at most link_days apart are linked, and chains of links form one
    hot spell. Links are found by equal keys: every spell looks up its neighbours on each nearby date.
    """
    spells = stored(spells, "local-spells")
    sides = neighbours.select("departement", "neighbour").unionByName(neighbours.select(F.col("neighbour").alias("departement"), F.col("departement").alias("neighbour")))
    nearby = F.explode(F.sequence(F.date_sub("date_debut", link_days), F.date_add("date_debut", link_days)))
    wanted = spells.join(F.broadcast(sides.distinct()), "departement").select("departement", "date_debut", "neighbour", nearby.alias("start"))
    others = spells.select(F.col("departement").alias("neighbour"), F.col("date_debut").alias("start"))
    links = stored(wanted.join(others, ["neighbour", "start"]), "links")

    ends = F.struct("date_debut", "departement"), F.struct(F.col("start").alias("date_debut"), F.col("neighbour").alias("departement"))
    found = connected_components(links.select(ends[0].alias("a"), ends[1].alias("b")))
    whole = spells.join(found.select("node.*", "component"), ["departement", "date_debut"], "left")
    # The smallest node of a component is its earliest spell, in the smallest department if several begin then.
    whole = whole.withColumn("component", F.coalesce("component", F.struct("date_debut", "departement")))
    earlier = links.where("start < date_debut").groupBy("departement", "date_debut").agg(
        F.min_by("neighbour", F.struct(F.datediff("date_debut", "start"), "neighbour")).alias("from_departement")
    )
    order = Window.partitionBy("component").orderBy("date_debut")
    return (
        whole.withColumn("arrival_rank", F.rank().over(order).cast("long"))
        .join(earlier, ["departement", "date_debut"], "left")
        .select(
            F.col("component.date_debut").alias("spell_start"),
            F.col("component.departement").alias("spell_origin"),
            "departement",
            "date_debut",
            "date_fin",
            F.datediff("date_debut", "component.date_debut").alias("lag_days"),
            "arrival_rank",
            "from_departement",
        )
    )


def heat_area_tracks(grid: DataFrame, min_c: float = AREA_MIN_C, step: float = GRID_STEP) -> DataFrame:
    """Connected hot areas of a heat map (see spatial.heat_map_grid), followed from day to day.

    Hot points one step apart belong to one area. Areas of successive dates that share points are linked; of several
    links the one with the most shared points, seen from both sides, continues the area, so that it keeps its
    identity through splits and merges. A point is numbered by date, latitude and longitude: the smallest number
    in an area is its corner, and the smallest corner on a track is where and when it began.
    """
    rows, columns = round(180 / step) + 1, round(360 / step)

    def numbered(row: str, column: str) -> F.Column:
        return (F.unix_date("date") * rows + F.col(row)) * columns + F.col(column)

    hot = grid.where(F.round("tx_c", 3) >= min_c).select(
        "date",
        "lat",
        "lon",
        "tx_c",
        F.round((F.col("lat") + 90) / step).cast("long").alias("row"),
        F.round((F.col("lon") + 180) / step).cast("long").alias("column"),
    )
    hot = stored(hot.withColumn("point", numbered("row", "column")), "hot-points")
    beside = hot.where(F.col("column") + 1 < columns).select("point", (F.col("point") + 1).alias("next"))
    above = hot.where(F.col("row") + 1 < rows).select("point", (F.col("point") + columns).alias("next"))
    links = beside.unionByName(above).join(hot.select(F.col("point").alias("next")), "next", "left_semi").select("point", "next")
    areas = hot.join(connected_components(links).withColumnRenamed("node", "point"), "point", "left")
    areas = stored(areas.withColumn("area", F.coalesce("component", "point")).drop("component"), "areas")

    day = rows * columns
    later = areas.select((F.col("point") - day).alias("point"), F.col("area").alias("later"))
    shared = areas.select("point", "area").join(later, "point").groupBy("area", "later").agg(F.count("*").alias("n"))
    most = F.struct((-F.col("n")).alias("n"), "later"), F.struct((-F.col("n")).alias("n"), "area")
    onwards, backwards = Window.partitionBy("area"), Window.partitionBy("later")
    shared = stored(shared.withColumns({"best_later": F.min(most[0]).over(onwards)["later"], "best_area": F.min(most[1]).over(backwards)["area"]}), "area-links")
    tracks = connected_components(shared.where("later = best_later and area = best_area").select("area", "later"))

    first = F.coalesce("component", "area")
    found = (
        areas.groupBy("date", "area")
        .agg(F.count("*").alias("nb_points"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.max("tx_c").alias("max_tx_c"))
        .join(tracks.withColumnRenamed("node", "area"), "area", "left")
        .join(shared.groupBy(F.col("later").alias("area")).agg(F.count("*").alias("nb_before")), "area", "left")
        .join(shared.groupBy("area").agg(F.count("*").alias("nb_after")), "area", "left")
        .withColumn("first", first)
    )
    in_day = F.pmod("first", F.lit(day))
    return found.select(
        "date",
        F.date_from_unix_date(((F.col("first") - in_day) / day).cast("int")).alias("first_date"),
        (F.floor(in_day / columns) * step - 90).cast("double").alias("first_lat"),
        (F.pmod(in_day, F.lit(columns)) * step - 180).cast("double").alias("first_lon"),
        "nb_points",
        "lat",
        "lon",
        "max_tx_c",
        F.coalesce("nb_before", F.lit(0)).alias("nb_before"),
        F.coalesce("nb_after", F.lit(0)).alias("nb_after"),
    )

"""Point-in-box geofencing through an index of grid cells.

A plain range join between pings and zones has no equality key, so Spark can
only run it as a nested loop (pings x zones).  Here every zone is cut into the
cells of a grid, and an index holds the zones of each cell.  A ping looks up
its one cell on each grid level and keeps the zones that pass the exact box
test, so it stays one row.

Each zone is placed on the finest level at which it covers at most
``max_cells`` cells, so no zone explodes into an unbounded number of rows:
large boxes simply use a coarser level.  Levels have edges that are powers of
two, so the cell arithmetic is exact in binary floating point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.session import materialize

# An index of at most this many cells (some tens of megabytes) goes to every executor; a larger one is joined by shuffling.
BROADCAST_CELLS = 200_000


def _cell(value: Column, edge: float) -> Column:
    return F.floor(value / F.lit(edge)).cast("long")


def zone_cells(zones: DataFrame, levels: Sequence[float], max_cells: int) -> DataFrame:
    """(level, cell_lat, cell_long) rows of every zone, with the zone's columns."""
    level_expr = None
    for i, edge in enumerate(levels):
        n_lat = _cell(F.col("max_lat"), edge) - _cell(F.col("min_lat"), edge) + 1
        n_long = _cell(F.col("max_long"), edge) - _cell(F.col("min_long"), edge) + 1
        fits = (n_lat * n_long) <= max_cells
        level_expr = F.when(fits, F.lit(i)) if level_expr is None else level_expr.when(fits, F.lit(i))
    last = len(levels) - 1
    placed = zones.withColumn("level", F.coalesce(level_expr, F.lit(last)))
    edge = F.element_at(F.array(*[F.lit(float(e)) for e in levels]), F.col("level") + 1)
    lat_cells = F.sequence(F.floor(F.col("min_lat") / edge).cast("long"), F.floor(F.col("max_lat") / edge).cast("long"))
    long_cells = F.sequence(F.floor(F.col("min_long") / edge).cast("long"),
                            F.floor(F.col("max_long") / edge).cast("long"))
    return (placed.withColumn("cell_lat", F.explode(lat_cells))
            .withColumn("cell_long", F.explode(long_cells)))


def with_zones(points: DataFrame, zones: DataFrame, levels: Sequence[float], max_cells: int, lat: str = "lat",
               lon: str = "long") -> DataFrame:
    """Add ``zones``: the names of all zones that contain the point, edges inclusive; none for a point without coordinates."""
    bounds = ["zone_name", "min_lat", "max_lat", "min_long", "max_long"]
    cells = materialize(zone_cells(zones.select(*bounds), levels, max_cells))
    is_small = cells.count() <= BROADCAST_CELLS
    for i, edge in enumerate(levels):
        index = cells.filter(F.col("level") == i).groupBy("cell_lat", "cell_long").agg(F.collect_list(F.struct(*bounds)).alias(f"_zones_{i}"))
        at = [_cell(points[lat], edge) == index["cell_lat"], _cell(points[lon], edge) == index["cell_long"]]
        points = points.join(F.broadcast(index) if is_small else index, at, "left").drop("cell_lat", "cell_long")
    near = F.concat(*[F.coalesce(f"_zones_{i}", F.array()) for i in range(len(levels))])
    inside = F.filter(near, lambda z: F.col(lat).between(z["min_lat"], z["max_lat"]) & F.col(lon).between(z["min_long"], z["max_long"]))
    return points.withColumn("zones", F.transform(inside, lambda z: z["zone_name"])).drop(*[f"_zones_{i}" for i in range(len(levels))])


def exclude_zones(zones: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop zones whose name is exactly one of ``names``."""
    if not names:
        return zones
    return zones.filter(~F.col("zone_name").isin(*names))

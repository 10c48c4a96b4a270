"""Exact nearest-neighbour join and all-pairs distance tables.

``nearest_neighbours`` finds, for every distinct located point, the
candidate at the smallest distance, ties broken by the smaller candidate
key.  It never builds a full Cartesian product of two large tables:

1. Points and candidates are first reduced to distinct coordinates (a
   candidate location keeps its smallest key, which is exactly the tie
   rule).
2. When the candidate side is proven small (at most ``BRUTE_FORCE_LIMIT``
   rows, a few thousand), it is broadcast and every point is compared with
   every candidate inside its own task, where the smallest distance folds as
   the pairs arrive; a second pass names the candidates at that distance.
   The bound keeps both the broadcast and the work per point small.
3. Otherwise both sides are bucketed into grid cells of side ``c`` and
   equi-joined on neighbouring cells (3 x 3 cells in the plane, 3 x 3 x 3
   cells of 3-D unit vectors on the sphere, which needs no special case at
   the poles or the date line).  A point whose best hit lies within ``c``
   is exact, because every candidate at least as close must sit in a
   neighbouring cell.  The rest are retried with a four times larger cell;
   once a cell spans the whole domain every candidate is a neighbour, so the
   last round is exact as well.  Between rounds the unresolved points are
   checkpointed to the shared folder.  Candidates sit in leaf cells that
   hold at most ``CELL_OCCUPANCY`` of them, and a point only opens the
   leaves that can hold its nearest candidate, so a dense hot spot costs
   its neighbours a few leaf boxes rather than all of its candidates.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.functions.geo import EARTH_DIAMETER_MILES, haversine_miles, planar_distance, unit_vector

PLANAR = "planar"
HAVERSINE = "haversine"

# Most candidates compared with every point by brute force; above this the
# grid search is used, whose candidate cells Spark still broadcasts while
# they are small, so points are never shuffled for the search.
BRUTE_FORCE_LIMIT = 2048

# Most candidates one grid cell may hold at the first round.  The first
# cell side is shrunk until no cell holds more, so a dense hot spot (even a
# large share of all candidates in one place) is searched with fine cells
# and each point meets at most 9 (plane) or 27 (sphere) such cells.
CELL_OCCUPANCY = 256

# Relative slack on the exactness test, far above rounding error of the
# cell arithmetic and far below any real distance difference.
_SLACK = 1e-9

# Absolute slack on straight lines, for places so close that the rounding of
# their coordinates counts.
_ROUNDING = 1e-12


def distance(metric: str, alat, alon, blat, blon) -> Column:
    if metric == PLANAR:
        return planar_distance(alat, alon, blat, blon)
    if metric == HAVERSINE:
        return haversine_miles(alat, alon, blat, blon)
    raise ValueError(f"unknown metric {metric!r}")


def _located_points(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return points.select(*by, "lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()


def _located_candidates(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        candidates.where(F.col("clat").isNotNull() & F.col("clon").isNotNull())
        .groupBy(*by, "clat", "clon")
        .agg(F.min("key").alias("key"))
    )


def _coords(metric: str, lat: str, lon: str) -> list[Column]:
    """Search coordinates: (lat, lon) degrees in the plane, unit vectors on
    the sphere (where straight-line distance grows with great-circle miles)."""
    if metric == PLANAR:
        return [F.col(lat), F.col(lon)]
    return list(unit_vector(lat, lon))


def _with_coords(rows: DataFrame, metric: str, lat: str, lon: str, prefix: str) -> DataFrame:
    return rows.select("*", *[v.alias(f"{prefix}{i}") for i, v in enumerate(_coords(metric, lat, lon))])


def _apart(metric: str) -> Column:
    """Squared straight line between a point's ``p`` and a candidate's ``q`` coordinates."""
    gaps = [F.col(f"p{i}") - F.col(f"q{i}") for i in range(_dims(metric))]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])


def _dims(metric: str) -> int:
    return 2 if metric == PLANAR else 3


def _within(line: Column, bound: Column) -> Column:
    """Whether a squared line is at most ``bound``, give or take rounding."""
    return F.sqrt(line) <= F.sqrt(bound) * (1 + _SLACK) + _ROUNDING


def _least(met: DataFrame, value: Column, name: str, point: Sequence[str], dims: int) -> DataFrame:
    """The smallest ``value`` per point, which keeps its coordinates.  A
    minimum of numbers folds as the rows arrive, so none of them is kept."""
    own = [f"p{i}" for i in range(dims)]
    return met.groupBy(*point).agg(F.min(value).alias(name), *[F.min(c).alias(c) for c in own])


def _arg_min(pairs: DataFrame, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """The nearest candidate per point, ties by key.  Spark sorts the rows for
    this minimum, so ``pairs`` should hold little more than the nearest."""
    best = (
        pairs.withColumn("d", distance(metric, "lat", "lon", "clat", "clon"))
        .groupBy(*by, "lat", "lon")
        .agg(F.min(F.struct("d", "key", "clat", "clon")).alias("b"))
    )
    return best.select(
        *by,
        "lat",
        "lon",
        F.col("b.key").alias("key"),
        F.col("b.d").alias("distance"),
        F.col("b.clat").alias("key_lat"),
        F.col("b.clon").alias("key_lon"),
    )


def _compare_all(pts: DataFrame, cands: DataFrame, metric: str, by: Sequence[str]) -> DataFrame:
    """Every point with every candidate, twice: first for the smallest
    distance alone, then for the candidates at that distance.  The points are
    few bytes but much work, so they are dealt to all cores."""
    small = F.broadcast(_with_coords(cands, metric, "clat", "clon", "q"))

    def pairs(points: DataFrame) -> DataFrame:
        return points.join(small, list(by)) if by else points.crossJoin(small)

    point = [*by, "lat", "lon"]
    pts = pts.repartition(pts.sparkSession.sparkContext.defaultParallelism, *point)
    nearest = _least(pairs(_with_coords(pts, metric, "lat", "lon", "p")), _apart(metric), "best", point, _dims(metric))
    return _arg_min(pairs(nearest).where(_within(_apart(metric), F.col("best"))), metric, by)


def nearest_neighbours(
    points: DataFrame,
    candidates: DataFrame,
    metric: str = PLANAR,
    broadcast_limit: int = BRUTE_FORCE_LIMIT,
    candidates_small: bool | None = None,
    cell_occupancy: int = CELL_OCCUPANCY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Nearest candidate of every distinct located point.

    ``points`` has ``lat, lon``; ``candidates`` has ``key, clat, clon``.
    Returns ``lat, lon, key, distance, key_lat, key_lon``: one row per
    distinct point with both coordinates, provided any candidate is located.
    ``candidates_small`` passes on the outcome of that size check when the
    caller already made it.  With ``by``, columns of both tables, a point only
    meets candidates with equal values there, such as those of its season; the
    result then starts with these columns.
    """
    pts = _located_points(points, by)
    cands = _located_candidates(candidates, by)
    if candidates_small is None:
        candidates_small = runtime.row_count_at_most(cands, broadcast_limit)
    if candidates_small:
        return _compare_all(pts, cands, metric, by)
    return _grid_nearest(pts, cands, metric, cell_occupancy, by)


# -- grid search -------------------------------------------------------------


def _planar_cells(c: float, lat: str, lon: str) -> list[Column]:
    return [F.floor(F.col(lat) / c), F.floor(F.col(lon) / c)]


def _sphere_cells(c: float, lat: str, lon: str) -> list[Column]:
    return [F.floor(v / c) for v in unit_vector(lat, lon)]


def _cells_around(rows: DataFrame, home: Sequence[str], cell: Sequence[str]) -> DataFrame:
    """Every row once for each cell next to its ``home``, and for that one,
    whose numbers then stand in ``cell`` instead.

    The steps to these cells are one constant.  Written out as expressions of
    the row they would make a method so long that Java leaves it uncompiled.
    """
    kept = [c for c in rows.columns if c not in home]
    steps = F.array(*[
        F.struct(*[F.lit(d).alias(f"step{i}") for i, d in enumerate(step)])
        for step in itertools.product((-1, 0, 1), repeat=len(cell))
    ])
    return rows.select("*", F.inline(steps)).select(
        *kept, *[(F.col(h) + F.col(f"step{i}")).alias(g) for i, (h, g) in enumerate(zip(home, cell))]
    )


def _start_cell(cands: DataFrame, metric: str) -> float:
    """A cell side that puts a few candidates in each occupied cell."""
    if metric == PLANAR:
        row = cands.agg(
            F.count(F.lit(1)),
            F.max("clat") - F.min("clat"),
            F.max("clon") - F.min("clon"),
        ).first()
        n, ex, ey = row[0], row[1] or 0.0, row[2] or 0.0
        area = max(ex * ey, ex * ex, ey * ey, 1e-12)
    else:
        x, y, z = unit_vector("clat", "clon")
        row = cands.agg(
            F.count(F.lit(1)),
            F.max(x) - F.min(x),
            F.max(y) - F.min(y),
            F.max(z) - F.min(z),
        ).first()
        n = row[0]
        ex, ey, ez = (v or 0.0 for v in row[1:])
        area = max(ex * ey, ey * ez, ex * ez, 1e-12)
    return 2.0 * math.sqrt(area / max(n, 1))


def _fitting_cell(cands: DataFrame, metric: str, c: float, cell_occupancy: int, by: Sequence[str] = ()) -> float:
    """Shrink ``c`` fourfold until no cell holds more than ``cell_occupancy``
    candidates.  Each probe is one aggregate over the (deduplicated)
    candidates; at most a few dozen probes reach any real coordinate spacing."""
    cells = _planar_cells if metric == PLANAR else _sphere_cells
    for _ in range(40):
        busiest = (
            cands.groupBy(*by, *cells(c, "clat", "clon"))
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )
        if busiest is None or busiest <= cell_occupancy:
            break
        c /= 4
    return c


def _grid_nearest(
    pts: DataFrame, cands: DataFrame, metric: str, cell_occupancy: int = CELL_OCCUPANCY, by: Sequence[str] = ()
) -> DataFrame:
    """Exact nearest candidates through a two-level grid.

    Leaf cells have the side ``c0`` at which no cell holds more than
    ``cell_occupancy`` candidates.  Round ``k`` searches coarse cells of side
    ``c = c0 * 4**k`` (leaf cells nest exactly inside them).  A point first
    meets the occupied leaf cells of its 3 x 3 (x 3) coarse neighbourhood,
    not their candidates: the smallest farthest-corner distance to a
    non-empty leaf bounds its nearest distance, so only leaves whose nearest
    corner lies within that bound are opened.  A point whose best candidate
    lies within ``c`` is exact; the rest go to the next round.
    """
    dims = _dims(metric)
    # A cell side from which every candidate is a neighbour of every point.
    whole = 360.0 if metric == PLANAR else 2.0
    leaf = [f"l{i}" for i in range(dims)]
    coarse = [f"g{i}" for i in range(dims)]
    own = [f"p{i}" for i in range(dims)]
    home = [f"h{i}" for i in range(dims)]

    point = [*by, "lat", "lon"]
    c0 = _fitting_cell(cands, metric, min(_start_cell(cands, metric), whole), cell_occupancy, by)
    # Leaf boxes are widened a little so that rounding in the cell
    # arithmetic can only make the distance bounds looser, never wrong.
    margin = c0 * 1e-6

    def leaf_ids(prefix: str) -> list[Column]:
        return [F.floor(F.col(f"{prefix}{i}") / c0).alias(n) for i, n in enumerate(leaf)]

    cand_leaf = runtime.lookup_side(_with_coords(cands, metric, "clat", "clon", "q").select("*", *leaf_ids("q")))
    leaves = runtime.lookup_side(cand_leaf.select(*by, *leaf).distinct())
    spread = pts.repartition(pts.sparkSession.sparkContext.defaultParallelism, *point)
    remaining = runtime.cut_lineage(_with_coords(spread, metric, "lat", "lon", "p"))
    gaps, fars = [], []
    for x, n in zip(own, leaf):
        lo = F.col(n) * c0 - margin
        hi = (F.col(n) + 1) * c0 + margin
        gap = F.greatest(lo - F.col(x), F.lit(0.0), F.col(x) - hi)
        far = F.greatest(F.abs(F.col(x) - lo), F.abs(F.col(x) - hi))
        gaps.append(gap * gap)
        fars.append(far * far)
    nearest_corner, farthest_corner = sum(gaps[1:], gaps[0]), sum(fars[1:], fars[0])

    found: list[DataFrame] = []
    ratio = 1
    while True:
        c = c0 * ratio
        final = c >= whole
        homes = leaves.select(*by, *leaf, *[F.floor(F.col(n) / ratio).alias(g) for n, g in zip(leaf, coarse)])

        def meet(points: DataFrame) -> DataFrame:
            at = [F.floor(F.floor(F.col(x) / c0) / ratio).alias(h) for x, h in zip(own, home)]
            return _cells_around(points.select("*", *at), home, coarse).join(homes, [*by, *coarse]).drop(*coarse)

        def opened(points: DataFrame, bound: str) -> DataFrame:
            near = meet(points).where(_within(nearest_corner, F.col(bound)))
            return near.join(cand_leaf, [*by, *leaf])

        bounded = _least(meet(remaining), farthest_corner, "bound", point, dims)
        nearest = _least(opened(bounded, "bound"), _apart(metric), "best", point, dims)
        if not final:
            # Only candidates within ``c`` are sure to be in the cells around.
            nearest = nearest.where(F.sqrt("best") <= c * (1 - _SLACK))
        nearest = runtime.cut_lineage(nearest)
        found.append(_arg_min(opened(nearest, "best").where(_within(_apart(metric), F.col("best"))), metric, by))
        if final:
            break
        remaining = runtime.cut_lineage(remaining.join(nearest.select(*point), point, "left_anti"))
        if remaining.isEmpty():
            break
        ratio *= 4
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


# -- pairs within a distance -------------------------------------------------

# Least side of a cell, well above the rounding error of unit vectors.
_LEAST_CELL = 1e-4


def pairs_within(points: DataFrame, candidates: DataFrame, miles: float) -> DataFrame:
    """Every distinct located point with every candidate at most ``miles``
    away, both as for ``nearest_neighbours``; gives ``lat, lon, key, miles``.

    Two places that close differ by at most one cell in each direction on a
    grid of unit vectors whose side is the straight line under that distance.
    So candidates are copied into the 27 cells around theirs and joined by
    cell, and only neighbours are ever compared.
    """
    reach = 2.0 * math.sin(min(max(miles, 0.0) / EARTH_DIAMETER_MILES, math.pi / 2))
    c = max(reach * (1 + 1e-6), _LEAST_CELL)
    home, cell = ["h0", "h1", "h2"], ["g0", "g1", "g2"]
    placed = (
        candidates.select("key", "clat", "clon")
        .where(F.col("clat").isNotNull() & F.col("clon").isNotNull())
        .distinct()
        .select("*", *[v.alias(h) for v, h in zip(_sphere_cells(c, "clat", "clon"), home)])
    )
    near = _cells_around(placed, home, cell)
    at = [v.alias(g) for v, g in zip(_sphere_cells(c, "lat", "lon"), cell)]
    return (
        _located_points(points)
        .select("lat", "lon", *at)
        .join(near, cell)
        .select("lat", "lon", "key", haversine_miles("lat", "lon", "clat", "clon").alias("miles"))
        .where(F.col("miles") <= miles)
    )


def pairs_closer(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every row of ``points`` (``lat, lon, reach``) with every row of
    ``candidates`` (``clat, clon``) less than ``reach`` miles away; adds the
    candidate's columns and ``miles``.

    Reaches are rounded up to powers of four.  Each power has a grid whose
    cells are at least that wide, so a point meets the candidates of its own
    grid's 27 cells around it.  A point with a short reach is thus never
    compared with candidates far beyond it.
    """
    home, cell = ["h0", "h1", "h2"], ["g0", "g1", "g2"]
    widest = math.ceil(math.log(EARTH_DIAMETER_MILES * math.pi / 2, 4))
    grids = range(widest + 1)
    # The straight line on the unit sphere under 4 ** g miles.
    sides = [2.0 * math.sin(min(4.0**g / EARTH_DIAMETER_MILES, math.pi / 2)) * (1 + 1e-6) for g in grids]

    def cells(grid: int) -> Column:
        return F.struct(F.lit(grid).alias("grid"), *[F.floor(F.col(f"q{i}") / sides[grid]).alias(g) for i, g in enumerate(cell)])

    own = F.greatest(F.lit(0), F.ceil(F.log(4.0, F.greatest("reach", F.lit(1.0)))).cast("int"))
    side = F.element_at(F.array(*[F.lit(s) for s in sides]), F.col("grid") + 1)
    at = [F.floor(F.col(f"p{i}") / side).alias(h) for i, h in enumerate(home)]
    reaching = points.where(F.col("reach") > 0).withColumn("grid", F.least(own, F.lit(widest)))
    near = _cells_around(_with_coords(reaching, HAVERSINE, "lat", "lon", "p").select(*reaching.columns, *at), home, cell)
    placed = _with_coords(candidates, HAVERSINE, "clat", "clon", "q").select(
        *candidates.columns, F.inline(F.array(*[cells(g) for g in grids]))
    )
    return (
        near.join(placed, ["grid", *cell])
        .drop("grid", *cell)
        .withColumn("miles", haversine_miles("lat", "lon", "clat", "clon"))
        .where(F.col("miles") < F.col("reach"))
    )


# -- all-pairs tables --------------------------------------------------------


def pair_table(
    left: DataFrame,
    right: DataFrame,
    broadcast_limit: int = runtime.BROADCAST_ROW_LIMIT,
    right_small: bool | None = None,
) -> DataFrame:
    """Every row of ``left`` with every row of ``right``.

    Used only where the result is defined as all pairs.  ``right`` should
    be the dimension side; it is broadcast when its row count is proven
    small, so the large side is never shuffled.  Without that bound Spark
    falls back to its blocked Cartesian product.  ``right_small`` passes on
    a size check the caller already made (for example on a superset).
    """
    if right_small is None:
        right_small = runtime.row_count_at_most(right, broadcast_limit)
    if right_small:
        return left.crossJoin(F.broadcast(right))
    return left.crossJoin(right)

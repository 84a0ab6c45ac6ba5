"""Route scoring over stored route responses.

A stored response holds alternative routes, each made of legs and steps, each
step an encoded polyline. Scoring samples every ``stride``-th decoded point
of each step, finds the occupied grid cells containing each sample by grid
arithmetic, and sums those cells' complaint counts per route. Everything is
exploded and aggregated on the executors; the cell table is bounded by the
grid size, so it is the only side ever broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions.polyline import cell_lengths, explode_points, polyline_malformed, with_paths
from blotter.operators.grid import GridSpec, per_cell
from blotter.operators.spatial import assign_cells

STEP_KEY = ("request_id", "route_idx", "leg_idx", "step_idx")


def _cell_weights(cells: DataFrame, spec: GridSpec) -> DataFrame:
    """The per-cell counts, broadcast when the grid bounds their number."""
    return per_cell(cells.select("cell_id", "total_count"), spec)


def distinct_requests(directions: DataFrame) -> DataFrame:
    """One row per request id; a retried request is stored as identical copies."""
    return directions.dropDuplicates(["request_id"])


def request_error(origin: str | Column = "origin", destination: str | Column = "destination") -> Column:
    """``Missing parameters`` when origin or destination is NULL or empty, else NULL.

    Text of only spaces is not empty and passes; the travel mode is not checked.
    """
    o = F.col(origin) if isinstance(origin, str) else origin
    d = F.col(destination) if isinstance(destination, str) else destination
    missing = o.isNull() | (o == "") | d.isNull() | (d == "")
    return F.when(missing, F.lit(presets.MISSING_PARAMETERS))


def validate_requests(directions: DataFrame) -> DataFrame:
    """``request_id, valid, error`` for every distinct request."""
    reqs = distinct_requests(directions).select("request_id", request_error().alias("error"))
    return reqs.select("request_id", F.col("error").isNull().alias("valid"), "error")


def with_request(df: DataFrame) -> DataFrame:
    """Add the ``request`` struct (origin and destination queries, travel mode)."""
    return df.withColumn("request", F.struct(
        F.struct(F.col("origin").alias("query")).alias("origin"),
        F.struct(F.col("destination").alias("query")).alias("destination"),
        F.col("travelMode").alias("travelMode"),
    ))


def route_rows(requests: DataFrame) -> DataFrame:
    """One row per route of each request, in provider order (``route_idx``)."""
    return requests.select("*", F.posexplode("routes").alias("route_idx", "route")).drop("routes")


def flatten_bounds(route: str | Column = "route") -> dict[str, Column]:
    """The route's south-west / north-east corners as four edges."""
    b = (F.col(route) if isinstance(route, str) else route).getField("bounds")
    return {
        "south": b.getField("southwest").getField("lat"),
        "west": b.getField("southwest").getField("lng"),
        "north": b.getField("northeast").getField("lat"),
        "east": b.getField("northeast").getField("lng"),
    }


def route_bounds(directions: DataFrame) -> DataFrame:
    """``request_id, route_idx, south, west, north, east`` per stored route."""
    routes = route_rows(distinct_requests(directions).select("request_id", "routes"))
    return routes.select("request_id", F.col("route_idx").cast("int"), *[
        v.alias(k) for k, v in flatten_bounds().items()])


def route_steps(directions: DataFrame) -> DataFrame:
    """One row per step: ``request_id, route_idx, leg_idx, step_idx, points``."""
    routes = route_rows(distinct_requests(directions).select("request_id", "routes"))
    legs = routes.select("request_id", "route_idx", F.posexplode("route.legs").alias("leg_idx", "leg"))
    steps = legs.select("request_id", "route_idx", "leg_idx", F.posexplode("leg.steps").alias("step_idx", "step"))
    return steps.select(
        "request_id",
        F.col("route_idx").cast("int"), F.col("leg_idx").cast("int"), F.col("step_idx").cast("int"),
        F.col("step.polyline.points").alias("points"),
    )


def _step_texts() -> Column:
    """The encoded texts of all steps of ``route``, in leg order."""
    return F.flatten(F.transform(
        F.coalesce(F.col("route.legs"), F.array()),
        lambda leg: F.transform(F.coalesce(leg.getField("steps"), F.array()),
                                lambda s: s.getField("polyline").getField("points")),
    ))


def decode_paths(steps: DataFrame, points: str = "points") -> DataFrame:
    """Every decoded point of every well-formed step, ``point_idx`` from 0.

    Malformed, empty and NULL steps give no rows.
    """
    return explode_points(steps, points, stride=1)


def sample_paths(steps: DataFrame, stride: int = presets.ROUTE_SAMPLE_STRIDE, points: str = "points") -> DataFrame:
    """Points ``0, stride, 2*stride, ...`` of each well-formed step (the index restarts per step)."""
    return explode_points(steps, points, stride=stride)


def point_weights(points: DataFrame, cells: DataFrame, spec: GridSpec,
                  lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Each point paired with every occupied cell whose closed box holds it.

    ``cells`` has ``cell_id`` and ``total_count`` for cells of ``spec``. The
    candidate cells come from grid arithmetic and the equi-join on cell id
    broadcasts the cell table when the grid's cell count (its proven upper
    bound) is small enough.
    """
    with_ids = assign_cells(points, spec, lat, lng, "closed")
    return with_ids.join(_cell_weights(cells, spec), on="cell_id", how="inner")


def route_report(directions: DataFrame, cells: DataFrame, spec: GridSpec,
                 stride: int = presets.ROUTE_SAMPLE_STRIDE, deduplicate: bool = True) -> DataFrame:
    """The scored alternatives of each distinct stored request.

    Invalid requests give one row with ``error = 'Missing parameters'`` and
    NULL route fields. Each route of a valid request gives its bounds, the
    number of sampled points and the score (sum of the complaint counts of
    the occupied cells holding each sample; 0 when none). A route with a
    malformed step gets NULL samples and score and ``error = 'Malformed
    polyline'``. Requests with NULL or empty routes give no rows.
    Pass ``deduplicate=False`` when each request id already occurs once
    (as after a streaming deduplication), to skip the shuffle that removes copies.
    """
    reqs = distinct_requests(directions) if deduplicate else directions
    reqs = reqs.withColumn("error", request_error())
    invalid = reqs.where(F.col("error").isNotNull()).select(
        "request_id", F.lit(None).cast("int").alias("route_idx"), "origin", "destination", "travelMode",
        *[F.lit(None).cast("double").alias(k) for k in ("south", "west", "north", "east")],
        F.lit(None).cast("bigint").alias("samples"), F.lit(None).cast("bigint").alias("score"), "error",
    )

    routes = route_rows(reqs.where(F.col("error").isNull()).drop("error"))
    route_cols = ["request_id", "route_idx", "origin", "destination", "travelMode",
                  "south", "west", "north", "east"]
    # A route without steps keeps one row with a NULL text so that it is reported.
    steps = routes.select("request_id", "route_idx", "origin", "destination", "travelMode",
                          *[v.alias(k) for k, v in flatten_bounds().items()],
                          F.posexplode_outer(_step_texts()).alias("_step", "_text"))
    # A step without points keeps one row with a NULL point, so one pass gives flags, samples and scores.
    marked = steps.withColumn("_bad", polyline_malformed("_text"))
    placed = assign_cells(explode_points(marked, "_text", stride, outer=True), spec, "lat", "lng", "closed", keep_unassigned=True)
    placed = placed.join(_cell_weights(cells, spec), on="cell_id", how="left")
    # Exactly one row per sample has the first candidate slot; it counts the sample.
    sampled = (F.col("_slot") == 0) & F.col("point_idx").isNotNull()
    per_route = placed.groupBy(*route_cols).agg(
        F.bool_or("_bad").alias("_bad"),
        F.count(F.when(sampled, 1)).alias("_n"),
        F.sum("total_count").alias("_score"),
    )
    good = per_route.select(
        "request_id", F.col("route_idx").cast("int"), "origin", "destination", "travelMode",
        "south", "west", "north", "east",
        F.when(~F.col("_bad"), F.col("_n")).alias("samples"),
        F.when(~F.col("_bad"), F.coalesce(F.col("_score"), F.lit(0))).cast("bigint").alias("score"),
        F.when(F.col("_bad"), F.lit(presets.MALFORMED_POLYLINE)).alias("error"),
    )
    return good.unionByName(invalid)


def route_responses(directions: DataFrame, cells: DataFrame, spec: GridSpec) -> DataFrame:
    """The whole answer to each stored request: ``request_id, error, status, request, routes, scores``.

    Routes keep their order and nesting; their bounds are flat and every step has its decoded ``path`` (NULL when
    malformed). ``scores`` has each route's score of :func:`route_report`. Empty lists stay empty and NULL ones
    NULL. An invalid request has nothing but its ``error``.
    """
    requests = distinct_requests(directions).withColumn("error", request_error())
    valid = with_request(requests.where("error is null"))
    texts = lambda route: F.flatten(F.transform(F.coalesce(route["legs"], F.array()), lambda leg: F.transform(
        F.coalesce(leg["steps"], F.array()), lambda step: step["polyline"]["points"])))
    every = F.array_compact(F.array_distinct(F.flatten(F.transform(F.coalesce("routes", F.array()), texts))))
    decoded = with_paths(valid.withColumn("texts", every)).withColumn("paths", F.map_from_arrays("texts", "paths"))
    step = lambda s: F.struct(s["polyline"].alias("polyline"), F.try_element_at("paths", s["polyline"]["points"]).alias("path"))
    leg = lambda x: F.struct(F.transform(x["steps"], step).alias("steps"))
    route = lambda r: F.struct(F.struct(*[v.alias(k) for k, v in flatten_bounds(r).items()]).alias("bounds"),
                               F.transform(r["legs"], leg).alias("legs"))

    scored = route_report(valid.select(*directions.columns), cells, spec, deduplicate=False)
    scores = scored.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("route_idx", "score")))["score"].alias("_scores"))
    whole = decoded.join(scores, "request_id", "left").select(
        "request_id", "error", "status", "request", F.transform("routes", route).alias("routes"),
        F.when(F.size("routes") > 0, F.col("_scores")).when(F.col("routes").isNotNull(), F.array().cast("array<bigint>")).alias("scores"))
    invalid = requests.where("error is not null").select("request_id", "error")
    return whole.unionByName(invalid, allowMissingColumns=True)


def length_exposure(directions: DataFrame, cells: DataFrame, spec: GridSpec) -> DataFrame:
    """How many complaints each route of the valid requests passes, weighed by the way through their cells.

    ``request_id, route_idx, length_km, exposure, mean_count``: the length of all steps, the sum over the grid
    cells of the route's km inside times the cell's complaints, and the one divided by the other. Unlike sampled
    points, this changes neither with the direction nor with how densely a path is drawn. Steps aren't joined to each
    other. All three are NULL when a step is malformed, the mean also for a route without length.
    """
    valid = distinct_requests(directions).where(request_error().isNull())
    routes = route_rows(valid.select("request_id", "routes"))
    steps = routes.select("request_id", F.col("route_idx").cast("int"), F.posexplode_outer(_step_texts()).alias("_step", "_text"))
    bad = steps.groupBy("request_id", "route_idx").agg(F.bool_or(polyline_malformed("_text")).alias("_bad"))

    degree = math.pi / 180 * presets.EARTH_RADIUS_KM
    middle = math.radians((presets.GRID_SOUTH + presets.GRID_NORTH) / 2)
    lengths = cell_lengths(steps, spec, "_text", (degree, degree * math.cos(middle)))
    passed = lengths.groupBy("request_id", "route_idx", "cell_id").agg(F.sum("km").alias("km"))
    weighed = passed.join(_cell_weights(cells, spec), "cell_id", "left").groupBy("request_id", "route_idx").agg(
        F.sum("km").alias("length_km"), F.sum(F.col("km") * F.coalesce("total_count", F.lit(0))).alias("exposure"))

    known = lambda c: F.when(~F.col("_bad"), F.coalesce(F.col(c), F.lit(0.0)))
    scored = bad.join(weighed, ["request_id", "route_idx"], "left").select(
        "request_id", "route_idx", known("length_km").alias("length_km"), known("exposure").alias("exposure"))
    return scored.withColumn("mean_count", F.when(F.col("length_km") > 0, F.col("exposure") / F.col("length_km")))


def rank_routes(report: DataFrame) -> DataFrame:
    """The routes of a route report, ranked within their request by score per sampled point.

    Rank 1 is the least dangerous; equal routes go by ``route_idx``. A route
    without samples or score can't be compared and has no rank.
    """
    routes = report.where(F.col("route_idx").isNotNull()).select(
        "request_id", "route_idx", "samples", "score",
        F.try_divide(F.col("score"), F.col("samples")).cast("double").alias("score_per_sample"),
    )
    order = Window.partitionBy("request_id").orderBy(F.col("score_per_sample").asc_nulls_last(), "route_idx")
    rank = F.when(F.col("score_per_sample").isNotNull(), F.row_number().over(order))
    return routes.withColumn("danger_rank", rank)

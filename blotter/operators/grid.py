"""Regular latitude/longitude grids.

A grid is described by a small immutable :class:`GridSpec`; the cells are
generated on the executors from ``spark.range`` and never listed on the
driver. Every edge is computed as ``origin + i * step`` in double precision,
the same expression wherever an edge is needed, so the cell table, the cell
assignment and the map layers agree to the last bit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets


def miles_to_degrees(miles: float, latitude: float, corrected: bool = False) -> tuple[float, float]:
    """Cell size in degrees of latitude and longitude for a side of ``miles``.

    By default the miles are divided by the kilometres-per-mile factor, as the
    standard analysis grid has always been built (its nominal quarter-mile
    cells are about 155 m). ``corrected=True`` multiplies instead, giving true
    miles. The longitude step is the latitude step over ``cos(latitude)``.
    """
    km = miles * presets.KM_PER_MILE if corrected else miles / presets.KM_PER_MILE
    dlat = km / (math.pi / 180 * presets.EARTH_RADIUS_KM)
    dlon = dlat / math.cos(math.radians(latitude))
    return dlat, dlon


@dataclass(frozen=True)
class GridSpec:
    """Origin (south-west corner), steps and size of a regular grid.

    Cell ``(r, c)`` has id ``r * cols + c``: ids start at 0 in the south-west
    and longitude varies fastest.
    """

    lat0: float
    lon0: float
    dlat: float
    dlon: float
    rows: int
    cols: int

    @property
    def n_cells(self) -> int:
        return self.rows * self.cols

    @classmethod
    def whole_cells(cls, south: float, west: float, north: float, east: float,
                    dlat: float, dlon: float) -> "GridSpec":
        """Only the cells lying wholly inside the box."""
        rows = math.floor((north - south) / dlat)
        cols = math.floor((east - west) / dlon)
        return cls(south, west, dlat, dlon, rows, cols)

    @classmethod
    def covering_cells(cls, south: float, west: float, north: float, east: float,
                       dlat: float, dlon: float) -> "GridSpec":
        """Cells covering the whole box, overhanging north and east."""
        rows = math.ceil((north - south) / dlat)
        cols = math.ceil((east - west) / dlon)
        return cls(south, west, dlat, dlon, rows, cols)

    # Edge expressions shared by every operator.
    def lat_edge(self, i: Column) -> Column:
        return F.lit(self.lat0) + i.cast("double") * F.lit(self.dlat)

    def lon_edge(self, i: Column) -> Column:
        return F.lit(self.lon0) + i.cast("double") * F.lit(self.dlon)

    def row_of(self, cell_id: Column) -> Column:
        return F.floor(cell_id / F.lit(self.cols))

    def col_of(self, cell_id: Column) -> Column:
        return cell_id % F.lit(self.cols)

    def bounds_columns(self, cell_id: str = "cell_id") -> dict[str, Column]:
        """``min_lat, min_lon, max_lat, max_lon`` of the cell with that id."""
        r = self.row_of(F.col(cell_id))
        c = self.col_of(F.col(cell_id))
        return {
            "min_lat": self.lat_edge(r),
            "min_lon": self.lon_edge(c),
            "max_lat": self.lat_edge(r + 1),
            "max_lon": self.lon_edge(c + 1),
        }


# Largest grid whose per-cell tables are broadcast; a per-cell table never has
# more rows than its grid has cells, so this bound is known before any job runs.
MAX_BROADCAST_CELLS = 5_000_000


def per_cell(df: DataFrame, spec: GridSpec) -> DataFrame:
    """Mark a table keyed by cell id for broadcast when the grid bounds it small enough."""
    return F.broadcast(df) if spec.n_cells <= MAX_BROADCAST_CELLS else df


def _preset_steps(corrected: bool = False) -> tuple[float, float]:
    mid_lat = (presets.GRID_SOUTH + presets.GRID_NORTH) / 2
    return miles_to_degrees(presets.GRID_CELL_MILES, mid_lat, corrected=corrected)


def preset_grid(corrected: bool = False) -> GridSpec:
    """The analysis grid: whole nominal quarter-mile cells inside the city box."""
    dlat, dlon = _preset_steps(corrected)
    return GridSpec.whole_cells(presets.GRID_SOUTH, presets.GRID_WEST, presets.GRID_NORTH,
                                presets.GRID_EAST, dlat, dlon)


def preset_covering_grid() -> GridSpec:
    """The map-layer grid: same origin and steps, covering the whole box."""
    dlat, dlon = _preset_steps()
    return GridSpec.covering_cells(presets.GRID_SOUTH, presets.GRID_WEST, presets.GRID_NORTH,
                                   presets.GRID_EAST, dlat, dlon)


def grid_cells(spark: SparkSession, spec: GridSpec, num_partitions: int | None = None) -> DataFrame:
    """One row per cell: ``cell_id, min_lat, min_lon, max_lat, max_lon``."""
    ids = spark.range(0, spec.n_cells, 1, num_partitions).withColumnRenamed("id", "cell_id")
    return ids.withColumns(spec.bounds_columns("cell_id"))


def cell_ring(min_lat: str | Column = "min_lat", min_lon: str | Column = "min_lon",
              max_lat: str | Column = "max_lat", max_lon: str | Column = "max_lon") -> Column:
    """Closed (longitude, latitude) ring of a box: SW, NW, NE, SE, SW."""
    s, w, n, e = (F.col(x) if isinstance(x, str) else x for x in (min_lat, min_lon, max_lat, max_lon))
    return F.array(
        F.array(w, s), F.array(w, n), F.array(e, n), F.array(e, s), F.array(w, s),
    )


def with_ring(cells: DataFrame, out: str = "coordinates") -> DataFrame:
    """Add each cell's polygon ring."""
    return cells.withColumn(out, cell_ring())

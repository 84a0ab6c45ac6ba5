"""Route jobs: SQL for the flattening steps, a plain-Python decoder and scorer for the rest."""

from __future__ import annotations

import math
import os

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.functions import polyline
from blotter.functions.polyline import cell_lengths, explode_points, polyline_malformed
from blotter.operators import grid
from blotter.operators import routes as route_ops
from blotter.plans import cells, cells_sql, routes, routes_sql
from conftest import assert_same, duck, rows_of_spark

DLAT = 0.0013970348184950516
DLON = 0.0018428656081240786


def decode_plain(text):
    """Straightforward decoder of the public polyline format; None when malformed."""
    if text is None:
        return []
    values, cur, shift = [], 0, 0
    for ch in text:
        b = ord(ch) - 63
        if b < 0 or b > 63:
            return None
        cur |= (b & 31) << shift
        shift += 5
        if b < 32:
            values.append(~(cur >> 1) if cur & 1 else cur >> 1)
            cur, shift = 0, 0
    if shift or len(values) % 2:
        return None
    out, lat, lng = [], 0, 0
    for i in range(0, len(values), 2):
        lat += values[i]
        lng += values[i + 1]
        out.append((lat / 100000, lng / 100000))
    return out


def plain_steps(tables_dir):
    df = pd.read_parquet(os.path.join(tables_dir, "directions.parquet"))
    df = df.drop_duplicates("request_id")
    out = []
    for rec in df.itertuples():
        rs = rec.routes
        if rs is None:
            continue
        for ri, route in enumerate(rs):
            for li, leg in enumerate(route["legs"] if route["legs"] is not None else []):
                for si, step in enumerate(leg["steps"] if leg["steps"] is not None else []):
                    pts = step["polyline"]["points"] if step["polyline"] is not None else None
                    out.append((rec.request_id, ri, li, si, pts))
    return out


def test_standard_example(spark):
    df = spark.createDataFrame([("_p~iF~ps|U_ulLnnqC_mqNvxq`@",)], "points string")
    assert not df.select(polyline_malformed("points")).first()[0]
    pts = explode_points(df, "points").orderBy("point_idx").collect()
    assert [(p.lat, p.lng) for p in pts] == [(38.5, -120.2), (40.7, -120.95), (43.252, -126.453)]


def test_malformed_texts(spark):
    # Made-up polyline texts: out-of-range character, unterminated value, odd value count.
    texts = ["_p~iF~ps|U", "_p~iF~ps|U_", "_p~iF", "abé", "", None, " _p~iF~ps|U"]
    df = spark.createDataFrame([(t,) for t in texts], "points string")
    got = [r.bad for r in df.select(polyline_malformed("points").alias("bad")).collect()]
    assert got == [decode_plain(t) is None for t in texts]


def test_long_and_odd_texts_decode_like_the_plain_decoder(spark):
    # Made-up polylines: a very long step, zero-padded values, a value over 64 bits, a trailing line break.
    texts = ["_p~iF~ps|U" + "AB" * 50_000, "____________??", "~" * 14 + "F?AB", "??\n", "_p~iF~ps|U"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, points string")
    got = {i: [] for i in range(len(texts))}
    for r in explode_points(df, "points").orderBy("id", "point_idx").toLocalIterator():
        got[r.id].append((r.lat, r.lng))
    assert len(got[0]) == 50_001
    for i, text in enumerate(texts):
        assert got[i] == (decode_plain(text) or []), i


def test_route_flattening_matches_sql(spark, sf001):
    con = duck(sf001)
    assert assert_same(routes.validate_requests(spark, sf001), con, routes_sql.VALIDATE_REQUESTS_SQL) > 0
    assert assert_same(routes.route_bounds(spark, sf001), con, routes_sql.ROUTE_BOUNDS_SQL) > 0
    assert assert_same(routes.route_steps(spark, sf001), con, routes_sql.ROUTE_STEPS_SQL) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_and_sample_match_plain_decoder(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want_all, want_samples = [], []
    for rid, ri, li, si, text in plain_steps(tables_dir):
        pts = decode_plain(text)
        for k, (lat, lng) in enumerate(pts or []):
            want_all.append((rid, ri, li, si, k, lat, lng))
            if k % 100 == 0:
                want_samples.append((rid, ri, li, si, k, lat, lng))
    got_all = rows_of_spark(routes.decode_step_paths(spark, tables_dir))
    assert got_all == sorted(want_all, key=lambda r: tuple((x is None, repr(x)) for x in r))
    got_samples = rows_of_spark(routes.sample_path_points(spark, tables_dir))
    assert got_samples == sorted(want_samples, key=lambda r: tuple((x is None, repr(x)) for x in r))


def test_sampling_restarts_per_step(spark):
    # Steps of 0, 1, 100, 101 and 250 points built from a made-up delta pattern.
    def encode_value(v):
        v = ~(v << 1) if v < 0 else v << 1
        out = ""
        while v >= 0x20:
            out += chr((0x20 | (v & 0x1F)) + 63)
            v >>= 5
        return out + chr(v + 63)

    def encode(n):
        return "".join(encode_value(1) + encode_value(-2) for _ in range(n))

    rows = [(1, 0, 0, i, encode(n)) for i, n in enumerate([0, 1, 100, 101, 250])]
    steps = spark.createDataFrame(rows, "request_id bigint, route_idx int, leg_idx int, step_idx int, points string")
    counts = {r.step_idx: r.n for r in route_ops.sample_paths(steps).groupBy("step_idx").agg(F.count("*").alias("n")).collect()}
    assert [counts.get(i, 0) for i in range(5)] == [0, 1, 1, 2, 3]
    decoded = route_ops.decode_paths(steps).where("point_idx % 100 = 0")
    assert rows_of_spark(decoded) == rows_of_spark(route_ops.sample_paths(steps))


def _cell_counts(tables_dir):
    con = duck(tables_dir)
    return {r[0]: r[1] for r in con.execute(
        f"SELECT cell_id, total_count FROM ({cells_sql.CELL_SEX_MAP_SQL})").fetchall()}


def _cells_holding(lat, lng, counts):
    """Brute force: every occupied cell whose closed box holds the point."""
    out = []
    for cid, n in counts.items():
        r, c = divmod(cid, 320)
        if (40.49 + r * DLAT <= lat <= 40.49 + (r + 1) * DLAT
                and -74.27 + c * DLON <= lng <= -74.27 + (c + 1) * DLON):
            out.append((cid, n))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_point_weights_and_report_match_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    counts = _cell_counts(sf001)
    want_w = []
    per_route = {}
    for rid, ri, li, si, text in plain_steps(sf001):
        pts = decode_plain(text)
        key = (rid, ri)
        entry = per_route.setdefault(key, [0, 0, False])
        if pts is None:
            entry[2] = True
            continue
        for k in range(0, len(pts), 100):
            lat, lng = pts[k]
            entry[0] += 1
            for cid, n in _cells_holding(lat, lng, counts):
                want_w.append((rid, ri, li, si, k, cid, n))
                entry[1] += n
    got_w = rows_of_spark(routes.route_point_weights(spark, sf001))
    assert got_w == sorted(want_w, key=lambda r: tuple((x is None, repr(x)) for x in r))

    report = {(r.request_id, r.route_idx): r for r in routes.route_report(spark, sf001).collect()}
    validity = {r.request_id: r.valid for r in routes.validate_requests(spark, sf001).collect()}
    for (rid, ri), (samples, score, bad) in per_route.items():
        if not validity[rid]:
            continue
        row = report[(rid, ri)]
        if bad:
            assert row.samples is None and row.score is None and row.error == "Malformed polyline"
        else:
            assert (row.samples, row.score, row.error) == (samples, score, None)
    invalid = [rid for rid, ok in validity.items() if not ok]
    for rid in invalid:
        row = report[(rid, None)]
        assert row.error == "Missing parameters" and row.score is None
    assert len(report) == len([k for k in report if k[1] is not None]) + len(invalid)


def test_routes_rank_by_score_per_sample(spark):
    report = spark.createDataFrame(
        [(1, 0, 10, 50), (1, 1, 2, 40), (1, 2, 4, 20), (1, 3, 0, 0), (1, 4, None, None), (2, 0, 1, 0), (3, None, None, None)],
        "request_id long, route_idx int, samples long, score long")
    got = {(r.request_id, r.route_idx): (r.score_per_sample, r.danger_rank) for r in route_ops.rank_routes(report).collect()}
    assert got == {(1, 0): (5.0, 1), (1, 2): (5.0, 2), (1, 1): (20.0, 3), (1, 3): (None, None), (1, 4): (None, None),
                   (2, 0): (0.0, 1)}


def encode(points):
    """Plain encoder of the public polyline format, for made-up paths."""
    out, last = [], (0, 0)
    for point in points:
        now = tuple(round(x * 100000) for x in point)
        for a, b in zip(now, last):
            value = (a - b) << 1 if a >= b else ~((a - b) << 1)
            while value >= 32:
                out.append(chr((value & 31 | 32) + 63))
                value >>= 5
            out.append(chr(value + 63))
        last = now
    return "".join(out)


SMALL = grid.GridSpec(lat0=0.0, lon0=0.0, dlat=0.25, dlon=0.5, rows=4, cols=3)


@pytest.mark.parametrize("path,want", [
    ([(0.1, 0.1), (0.1, 1.1)], {0: 0.4, 1: 0.5, 2: 0.1}),
    ([(0.1, 1.1), (0.1, 0.7), (0.1, 0.1)], {0: 0.4, 1: 0.5, 2: 0.1}),           # turned round, a further point
    ([(0.25, 0.0), (0.25, 0.5)], {3: 0.5}),                                      # along an edge: the cell north of it
    ([(0.0, 0.5), (0.25, 0.5)], {1: 0.25}),                                      # the cell east of it
    ([(0.0, 0.0), (0.5, 1.0)], {0: 0.3125**0.5, 4: 0.3125**0.5}),                # through a corner
    ([(-1.0, 0.1), (0.1, 0.1)], {None: 1.0, 0: 0.1}),                            # from outside
    ([(0.9, 1.4), (5.0, 1.4)], {11: 0.1, None: 4.0}),
    ([(0.1, 0.1), (0.1, 0.1)], {0: 0.0}),
    ([(0.1, 0.1)], {}),
])
def test_lengths_per_cell(spark, path, want):
    got = cell_lengths(spark.createDataFrame([(encode(path),)], "points string"), SMALL)
    assert {r["cell_id"]: r["km"] for r in got.collect()} == pytest.approx(want)


def test_exposure_adds_up_on_stored_routes(spark, odd):
    found = {(r["request_id"], r["route_idx"]): r for r in routes.route_length_exposure(spark, odd).collect()}
    report = routes.route_report(spark, odd).where("route_idx is not null").collect()
    assert set(found) == {(r["request_id"], r["route_idx"]) for r in report}
    counts = {r["cell_id"]: r["total_count"] for r in cells.cell_sex_map(spark, odd).collect()}
    km = math.pi / 180 * 6371
    wide = math.cos(math.radians(40.705))
    lengths, exposures, bad = {}, {}, set()
    for request, route, _, _, text in plain_steps(odd):
        points = decode_plain(text)
        if points is None:
            bad.add((request, route))
        for (a, b), (c, d) in zip(points or [], (points or [])[1:]):
            length = km * math.hypot(c - a, (d - b) * wide)
            lengths[request, route] = lengths.get((request, route), 0) + length
            parts = 60  # the way through each cell, by many small steps
            for i in range(parts):
                lat, lng = a + (c - a) * (i + 0.5) / parts, b + (d - b) * (i + 0.5) / parts
                r, q = math.floor((lat - 40.49) / DLAT), math.floor((lng + 74.27) / DLON)
                n = counts.get(r * 320 + q, 0) if 0 <= r < 307 and 0 <= q < 320 else 0
                exposures[request, route] = exposures.get((request, route), 0) + n * length / parts
    for key, row in found.items():
        if key in bad:
            assert (row["length_km"], row["exposure"], row["mean_count"]) == (None, None, None)
        else:
            assert row["length_km"] == pytest.approx(lengths.get(key, 0))
            assert row["exposure"] == pytest.approx(exposures.get(key, 0), rel=0.02, abs=0.5)
            assert row["mean_count"] == (pytest.approx(row["exposure"] / row["length_km"]) if row["length_km"] else None)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_whole_responses(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = {r["request_id"]: r for r in routes.route_responses(spark, tables_dir).collect()}
    stored = {r["request_id"]: r for r in spark.read.parquet(os.path.join(tables_dir, "directions.parquet")).collect()}
    scores = {(r["request_id"], r["route_idx"]): r["score"] for r in routes.route_report(spark, tables_dir).collect()}
    assert set(got) == set(stored)
    for key, raw in stored.items():
        answer = got[key]
        if not raw["origin"] or not raw["destination"]:
            assert tuple(answer) == (key, "Missing parameters", None, None, None, None)
            continue
        assert answer["error"] is None and answer["status"] == raw["status"]
        assert answer["request"] == ((raw["origin"],), (raw["destination"],), raw["travelMode"])
        if raw["routes"] is None:
            assert answer["routes"] is None and answer["scores"] is None
            continue
        assert answer["scores"] == [scores[key, i] for i in range(len(raw["routes"]))]
        for route, was in zip(answer["routes"], raw["routes"], strict=True):
            corner = lambda c: (was["bounds"][c]["lat"], was["bounds"][c]["lng"]) if was["bounds"] and was["bounds"][c] else (None, None)
            assert tuple(route["bounds"]) == corner("southwest") + corner("northeast")
            steps = [s for leg in route["legs"] or [] for s in leg["steps"] or []]
            texts = [s["polyline"]["points"] for leg in was["legs"] or [] for s in leg["steps"] or []]
            assert [s["polyline"]["points"] for s in steps] == texts
            assert [s["path"] and [tuple(p) for p in s["path"]] for s in steps] == [None if t is None else decode_plain(t) for t in texts]


def test_texts_are_decoded_in_pieces_of_bounded_size(monkeypatch):
    monkeypatch.setattr(polyline, "CHUNK_CHARS", 10)
    lists = [["?" * 6], None, ["?" * 4, None], ["?" * 30], [], ["??", "??"]]
    pieces = [p["texts"].to_pylist() for p in polyline._pieces(pa.RecordBatch.from_pydict({"texts": lists}))]
    assert sum(pieces, []) == lists
    assert max(sum(len(t or "") for row in p for t in row or []) for p in pieces if len(p) > 1) <= 10 and len(pieces) == 3

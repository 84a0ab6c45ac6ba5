"""Sources and sinks: area features against SQL, CSV and GeoJSON round trips, job writers."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans.jobs import run_job
from blotter.operators import trends
from blotter.plans import areas, areas_sql, cells, jobs, reports
from blotter.schema import COMPLAINTS
from blotter.sources.csv import import_complaints, scan_csv_strings, scan_csv_typed, scan_result_csv, sink_csv
from blotter.sources.geojson import scan_feature_collections, sink_feature_collections
from blotter.sources.tables import read_area_features, table_path
from conftest import assert_same, duck, rows_of_spark


def test_area_features_match_sql(spark, sf001):
    assert assert_same(areas.scan_area_features(spark, sf001), duck(sf001), areas_sql.SCAN_AREA_FEATURES_SQL) > 0


def test_area_features_shapes(spark, sf001):
    rows = areas.scan_area_features(spark, sf001).collect()
    kinds = {r.geometry_type for r in rows}
    assert kinds <= {"Polygon", "MultiPolygon", None}
    for r in rows:
        if r.geometry_type == "Polygon":
            assert len(r.polygons) == 1
        if r.geometry_type is None:
            assert r.polygons is None
        else:
            assert all(len(p) == 2 for poly in r.polygons for ring in poly for p in ring)


def test_series_csv_round_trip_with_repeated_headers(spark, sf0001):
    series = reports.yearly_by_victim_race(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="series-")
    path = os.path.join(folder, "race")
    series.coalesce(2).write.csv(path, header=True)
    # Concatenate the part files as a downstream tool would, headers included.
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    merged = os.path.join(folder, "merged")
    os.mkdir(merged)
    with open(os.path.join(merged, "all.csv"), "w") as out:
        for p in parts:
            with open(os.path.join(path, p)) as f:
                out.write(f.read())
    schema = reports.series_schema("VIC_RACE")
    back = scan_result_csv(spark, merged, schema)
    assert rows_of_spark(back) == rows_of_spark(series)
    assert back.where(F.col("VIC_RACE") == "VIC_RACE").count() == 0


def test_reload_series_csv_is_exact(spark, sf0001):
    back = reports.reload_series_csv(spark, sf0001)
    want = reports.yearly_by_victim_sex(spark, sf0001)
    got = back.where("series = 'victim_sex'").select("year", F.col("category").alias("VIC_SEX"), "n")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_typed_csv_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "t.csv"), "w") as f:
        f.write("extra,n,year\nx,5,2020\ny,oops,2021\n")
    schema = reports.series_schema("extra")
    rows = scan_csv_typed(spark, folder, schema).orderBy("extra").collect()
    assert [(r.year, r.extra, r.n) for r in rows] == [(2020, "x", 5), (2021, "y", None)]
    text = scan_csv_strings(spark, folder)
    assert all(f.dataType.simpleString() == "string" for f in text.schema.fields)
    assert sorted(r.n for r in text.collect()) == ["5", "oops"]


def test_grid_geojson_parses_back(spark, sf0001):
    df = cells.export_grid_geojson(spark, sf0001)
    sample = df.orderBy("cell_id").limit(3).collect()
    grid_rows = cells.grid_covering_cells(spark, sf0001).orderBy("cell_id").limit(3).collect()
    for feat, g in zip(sample, grid_rows):
        obj = json.loads(feat.feature)
        assert obj["type"] == "Feature" and obj["geometry"]["type"] == "Polygon"
        assert "properties" not in obj
        assert obj["geometry"]["coordinates"] == [[list(p) for p in g.coordinates]]
    assert df.count() == 308 * 321


def test_job_writers(spark, sf0001):
    out = tempfile.mkdtemp(prefix="jobs-")
    path = jobs.run_job(spark, "audit_complaints", sf0001, out)
    reports_written = {d for d in os.listdir(path) if d.startswith("report=")}
    assert reports_written == {f"report={r}" for r in
                               ("invalid_date", "invalid_date_total", "label_conflict", "domain",
                                "null_count", "value_count", "outlier")}
    layer = jobs.run_job(spark, "sex_class_layer", sf0001, out)
    first = json.loads(spark.read.text(layer).first().value)
    assert isinstance(first["properties"]["COLOUR"], int)
    sorted_cells = jobs.run_job(spark, "cell_sex_map", sf0001, out)
    ids = [r.cell_id for r in spark.read.parquet(sorted_cells).collect()]
    assert ids == sorted(ids)


def test_yearly_matrix_fills_gaps_with_zero(spark):
    series = spark.createDataFrame(
        [(2020, "F", 3), (2020, "M", 1), (2021, "F", 2), (None, "M", 7), (2022, "X", 4)],
        "year int, VIC_SEX string, n bigint")
    rows = {r.year: (r.F, r.M) for r in trends.pivot_series(series, "VIC_SEX", ["F", "M"]).collect()}
    assert rows == {2020: (3, 1), 2021: (2, 0), 2022: (0, 0)}


def test_csv_keeps_labels_exactly(spark, tmp_path):
    # Made-up labels with what CSV readers tend to change.
    labels = [" outer spaces ", 'a "quoted" word', "two\nlines", "comma, inside", "back\\slash", "", None]
    df = spark.createDataFrame([(2019, label, 1) for label in labels], "year int, label string, n long")
    sink_csv(df, str(tmp_path / "series"))
    back = scan_result_csv(spark, str(tmp_path / "series"), df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_offense_series_job_replaces_its_output(spark, sf0001, tmp_path):
    for _ in range(2):
        run_job(spark, "yearly_by_offense", sf0001, str(tmp_path))


def test_complaint_export_keeps_every_text(spark, tmp_path):
    texts = ["", None, "(null)", " a ", 'say "x", y', "back\\slash", "\\", '\\"', "two\nlines", "two\r\nlines", "a\rb", "é漢", "#x", ","]
    rows = [tuple(t if f.dataType == T.StringType() else None if i % 2 else i if f.dataType == T.IntegerType() else i / 7
                  for f in COMPLAINTS) for i, t in enumerate(texts)]
    want = spark.createDataFrame(rows, COMPLAINTS)
    path = str(tmp_path / "export")
    sink_csv(want.select(F.lit("x").alias("note"), *reversed(want.columns)), path)
    got = import_complaints(spark, path)
    assert got.schema.simpleString() == COMPLAINTS.simpleString()
    assert rows_of_spark(got) == rows_of_spark(want)


def test_feature_collection_files_give_the_same_features(spark, sf0001, tmp_path):
    raw = read_area_features(spark, table_path(sf0001, "area_features")).orderBy("feature_id").collect()
    (tmp_path / "areas.geojson").write_text(
        '{"type": "FeatureCollection", "features": [' + ",\n".join(r.feature for r in raw) + "]}")
    (tmp_path / "none.geojson").write_text('{"type": "FeatureCollection", "features": []}')
    got = scan_feature_collections(spark, str(tmp_path)).orderBy("feature_idx").collect()
    want = areas.scan_area_features(spark, sf0001).orderBy("feature_id").collect()
    assert [(r.source_file, r.feature_idx) for r in got] == [("areas.geojson", i) for i in range(len(raw))]
    assert ([(r.geometry_type, r.polygons, r.properties) for r in got]
            == [(r.geometry_type, r.polygons, r.properties) for r in want])


def test_files_with_a_feature_per_line_are_split(spark, sf0001, tmp_path):
    raw = read_area_features(spark, table_path(sf0001, "area_features"))
    sink_feature_collections(raw, str(tmp_path / "areas"), order="feature_id")
    ordered = raw.orderBy("source_file", "feature_id").collect()
    for folder in (tmp_path / "areas").glob("source_file=*"):
        text = "".join(part.read_text() for part in folder.glob("part-*"))
        assert len(json.loads(text)["features"]) == sum(r.source_file == folder.name[12:] for r in ordered)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        got = scan_feature_collections(spark, str(tmp_path / "areas"))
        assert got.rdd.getNumPartitions() > 2
        got = got.orderBy("source_file", "feature_idx").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {r.feature_id: r for r in areas.scan_area_features(spark, sf0001).collect()}
    places = {}
    for row, r in zip(got, ordered, strict=True):
        assert (row.source_file, row.feature_idx) == (r.source_file, places.setdefault(r.source_file, 0))
        places[r.source_file] += 1
        same = want[r.feature_id]
        assert (row.geometry_type, row.polygons, row.properties) == (same.geometry_type, same.polygons, same.properties)


def test_exports_are_split_unless_texts_hold_line_breaks(spark, tmp_path):
    """Made-up labels with quotes and commas; only the second export has a line break in one."""
    for name, odd in (("plain", 'say "x", y'), ("broken", "two\nlines")):
        want = spark.createDataFrame([(i, odd if i == 70 else f'"{i}", no') for i in range(400)], "n int, label string")
        sink_csv(want.coalesce(1), str(tmp_path / name))
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        try:
            back = scan_result_csv(spark, str(tmp_path / name), want.schema)
            assert (back.rdd.getNumPartitions() > 1) == (name == "plain")
            assert sorted(back.collect()) == sorted(want.collect())
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)

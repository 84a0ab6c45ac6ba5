"""Hand-worked cases for single operators, on small rows built here (odd rows included)."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter import presets
from blotter.functions.dates import parse_date, report_year
from blotter.operators import audit, cleaning, grid, profiles, routes, spatial, trends
from blotter.operators.grid import GridSpec
from blotter.session import sql_over_views


def test_dates_are_strict(spark):
    texts = ["01/02/2020", "01/02/1015", "1/2/2020", "02/30/2020", "01/02/20", "(null)", None,
             " 07/04/2016", "2019-03-04", "12/31/2019 ", "UNKNOWN"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [(r.p.isoformat() if r.p else None) for r in df.select(parse_date("d").alias("p")).collect()]
    assert got == ["2020-01-02", "1015-01-02"] + [None] * 9
    years = [r.y for r in df.select(report_year("d").alias("y")).collect()]
    assert years[:2] == [2020, 1015] and set(years[2:]) == {None}


def test_keep_unique_keys_drops_every_copy_and_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    assert [r.k for r in cleaning.keep_unique_keys(df, "k").collect()] == ["b"]


def _raw(spark, rows):
    """Raw complaint rows from dicts; unspecified columns are NULL."""
    from blotter import schema
    full = [tuple(r.get(c) for c in presets.RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schema.COMPLAINTS)


def _row(num, **kw):
    base = {"CMPLNT_NUM": num, "CMPLNT_FR_DT": "01/02/2020", "RPT_DT": "01/03/2020", "KY_CD": 101,
            "OFNS_DESC": "X", "SUSP_AGE_GROUP": "25-44", "Latitude": 40.7, "Longitude": -74.0, "VIC_SEX": "F"}
    base.update(kw)
    return base


def test_cleaning_counts_ids_before_other_filters(spark):
    # Two rows share an id and one of them has a bad date: both go.
    rows = [_row("1"), _row("1", CMPLNT_FR_DT="02/30/2020"), _row("2"), _row("3", OFNS_DESC="Y")]
    out = cleaning.clean_complaints(_raw(spark, rows))
    assert sorted(r.CMPLNT_NUM for r in out.collect()) == ["2", "3"]


def test_position_filter_and_outliers(spark):
    rows = [_row(str(i), Latitude=lat, OFNS_DESC=lab) for i, (lat, lab) in
            enumerate([(40.0, "X"), (42.0, "Y"), (42.01, "X"), (None, "Y")])]
    raw = _raw(spark, rows)
    kept = cleaning.filter_bbox(raw)
    assert sorted(r.Latitude for r in kept.collect()) == [40.0, 42.0]
    out = audit.range_outliers(raw).first()
    assert (out.lat_outliers, out.lon_outliers) == (1, 0)


def test_label_repair_and_two_label_rule(spark):
    rows = [_row("1", KY_CD=1, OFNS_DESC="X"), _row("2", KY_CD=1, OFNS_DESC="(null)"),
            _row("3", KY_CD=1, OFNS_DESC=None),
            _row("4", KY_CD=2, OFNS_DESC="X"), _row("5", KY_CD=2, OFNS_DESC="Y"),
            _row("6", KY_CD=3, OFNS_DESC="X"),
            _row("7", KY_CD=4, OFNS_DESC="X"), _row("8", KY_CD=4, OFNS_DESC="Y"),
            _row("9", KY_CD=4, OFNS_DESC="(null)")]
    out = {r.CMPLNT_NUM: r.OFNS_DESC for r in cleaning.clean_complaints(_raw(spark, rows)).collect()}
    # Code 1 (X and '(null)'): repaired; code 2 (X, Y): unchanged; codes 3 and 4 drop.
    assert out == {"1": "X", "2": "X", "3": None, "4": "X", "5": "Y"}
    fixed = {r.CMPLNT_NUM: r.OFNS_DESC
             for r in cleaning.clean_complaints(_raw(spark, rows), corrected=True).collect()}
    assert fixed["6"] == "X" and fixed["9"] == "Y" and len(fixed) == 9


def test_canonical_label_is_greatest_not_commonest(spark):
    df = spark.createDataFrame([(1, "X"), (1, "X"), (1, "Y"), (1, "(null)")], "KY_CD int, OFNS_DESC string")
    assert cleaning.canonical_labels(df).first().canonical == "Y"


def test_suspect_age_rules(spark):
    rows = [_row("1", SUSP_AGE_GROUP="(null)", SUSP_RACE="(null)"), _row("2", SUSP_AGE_GROUP=None),
            _row("3", SUSP_AGE_GROUP="-942"), _row("4", OFNS_DESC="Y", SUSP_RACE=None)]
    out = {r.CMPLNT_NUM: (r.SUSP_AGE_GROUP, r.SUSP_RACE) for r in cleaning.clean_complaints(_raw(spark, rows)).collect()}
    assert out == {"1": ("UNKNOWN", "UNKNOWN"), "4": ("25-44", None)}
    fixed = {r.CMPLNT_NUM: (r.SUSP_AGE_GROUP, r.SUSP_RACE)
             for r in cleaning.clean_complaints(_raw(spark, rows), corrected=True).collect()}
    assert fixed == {"1": ("UNKNOWN", "UNKNOWN"), "2": ("UNKNOWN", "UNKNOWN"), "4": ("25-44", "UNKNOWN")}


def test_whole_and_covering_grids(spark):
    whole = GridSpec.whole_cells(0.0, 0.0, 2.5, 2.5, 1.0, 1.0)
    cover = GridSpec.covering_cells(0.0, 0.0, 2.5, 2.5, 1.0, 1.0)
    assert (whole.n_cells, cover.n_cells) == (4, 9)
    assert grid.grid_cells(spark, cover).count() == 9
    preset = grid.preset_grid()
    assert (preset.rows, preset.cols) == (307, 320)
    assert (preset.dlat, preset.dlon) == (0.0013970348184950516, 0.0018428656081240786)
    true_miles = grid.preset_grid(corrected=True)
    assert (true_miles.rows, true_miles.cols) == (118, 123)


def test_closed_and_half_open_assignment(spark):
    spec = GridSpec(0.0, 0.0, 1.0, 1.0, 2, 2)
    pts = spark.createDataFrame(
        [(0, 0.5, 0.5), (1, 0.5, 1.0), (2, 1.0, 1.0), (3, 2.0, 2.0), (4, 3.0, 3.0), (5, None, 1.0),
         (6, 1e300, -1e300)], "p int, lat double, lon double")
    closed = {}
    for r in spatial.assign_cells(pts, spec, "lat", "lon").collect():
        closed.setdefault(r.p, set()).add(r.cell_id)
    assert closed == {0: {0}, 1: {0, 1}, 2: {0, 1, 2, 3}, 3: {3}}
    half = {r.p: r.cell_id for r in spatial.assign_cells(pts, spec, "lat", "lon", edges="half_open").collect()}
    assert half == {0: 0, 1: 1, 2: 3}


def test_join_within_exact_and_overlap(spark):
    spec = GridSpec(0.0, 0.0, 1.0, 1.0, 2, 2)
    boxes = grid.grid_cells(spark, spec).where("cell_id = 0").withColumn("total_count", F.lit(5))
    polys = spark.createDataFrame([
        (10, [[0.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 0.0], [0.0, 0.0]]),
        (11, [[0.5, 0.5], [0.5, 1.5], [1.5, 1.5], [1.5, 0.5], [0.5, 0.5]]),
    ], "polygon_id int, coordinates array<array<double>>")
    got = [(r.polygon_id, r.cell_id) for r in spatial.join_within(polys, boxes, spec).collect()]
    assert got == [(10, 0)]


def test_join_within_with_tolerance_equals_testing_every_box(spark):
    spec, t = GridSpec(0.0, 0.0, 1.0, 1.0, 3, 4), 0.1
    boxes = grid.grid_cells(spark, spec)
    spots = [(x, y, d) for x in (-0.15, -0.05, 0.5, 0.95, 1.05, 3.95, 4.05) for y in (-0.1, 0.92, 2.0, 3.05) for d in (0.05, 0.2, 1.15)]
    polys = spark.createDataFrame(
        [(i, [[x, y], [x, y + d], [x + d, y + d], [x, y]]) for i, (x, y, d) in enumerate(spots)], "polygon_id int, coordinates array<array<double>>")
    want = sorted((i, b.cell_id) for i, (x, y, d) in enumerate(spots) for b in boxes.collect()
                  if b.min_lon - t <= x and x + d <= b.max_lon + t and b.min_lat - t <= y and y + d <= b.max_lat + t)
    got = spatial.join_within(polys, boxes, spec, tolerance=t)
    assert sorted((r.polygon_id, r.cell_id) for r in got.collect()) == want


def test_sex_ratio_classes(spark):
    pairs = [(3, 2), (5, 4), (1, 1), (4, 5), (2, 3), (0, 0)]
    df = spark.createDataFrame(pairs, "female long, male long")
    got = [r.c for r in df.select(profiles.sex_ratio_class().alias("c")).collect()]
    assert got == [0, 1, 2, 2, 4, 0]
    fixed = [r.c for r in df.select(profiles.sex_ratio_class(corrected=True).alias("c")).collect()]
    assert fixed == [0, 1, 2, 3, 4, 5]


def test_age_profile_is_not_an_argmax_but_dominant_is(spark):
    bands = ["<18"] * 3 + ["25-44"] * 2 + ["65+"] + ["UNKNOWN"] * 9
    df = spark.createDataFrame([(7, b) for b in bands], "cell_id long, VIC_AGE_GROUP string")
    prof = profiles.cell_category_profile(df, "VIC_AGE_GROUP", presets.AGE_CODES)
    assert sorted((r.VIC_AGE_GROUP, r.n, r.class_code) for r in prof.collect()) == \
        [("25-44", 2, 3), ("65+", 1, 7), ("<18", 3, 1)]
    top = profiles.dominant_category(prof, "VIC_AGE_GROUP", presets.AGE_CODES).first()
    assert (top.VIC_AGE_GROUP, top.n, top.class_code) == ("<18", 3, 1)
    tie = spark.createDataFrame([(1, "45-64", 2, 4), (1, "18-24", 2, 2)],
                                "cell_id long, VIC_AGE_GROUP string, n long, class_code int")
    assert profiles.dominant_category(tie, "VIC_AGE_GROUP", presets.AGE_CODES).first().VIC_AGE_GROUP == "18-24"


def test_null_and_bad_report_dates_in_series(spark):
    rows = [_row("1", RPT_DT=None, VIC_AGE_GROUP="<18"), _row("2", RPT_DT="bad", VIC_AGE_GROUP="<18")]
    raw = _raw(spark, rows)
    offense = trends.yearly_by_offense(raw).collect()
    assert [(r.year, r.n) for r in offense] == [(None, 1)]
    ages = trends.yearly_by_victim(raw, "VIC_AGE_GROUP").collect()
    assert [(r.year, r.n) for r in ages] == [(None, 2)]


def test_audit_scalar_reports_have_zero_rows(spark):
    rows = [_row("1", CMPLNT_TO_DT="01/02/2020", SUSP_RACE="W", SUSP_SEX="M")]
    out = {(r.report, r.column_name): r.n for r in audit.audit_complaints(_raw(spark, rows)).collect()
           if r.report in ("invalid_date_total", "null_count", "outlier")}
    assert out == {("invalid_date_total", None): 0, ("null_count", "SUSP_AGE_GROUP"): 0,
                   ("null_count", "SUSP_RACE"): 0, ("null_count", "SUSP_SEX"): 0,
                   ("outlier", "Latitude"): 0, ("outlier", "Longitude"): 0}


def test_request_validation_and_request_struct(spark):
    df = spark.createDataFrame(
        [(1, "a", "b", "DRIVING"), (2, "", "b", None), (3, "  ", "b", "walking"), (4, "a", None, None)],
        "request_id long, origin string, destination string, travelMode string")
    checked = {r.request_id: (r.valid, r.error) for r in
               routes.validate_requests(df.withColumn("routes", F.lit(None))).collect()}
    assert checked == {1: (True, None), 2: (False, "Missing parameters"), 3: (True, None),
                       4: (False, "Missing parameters")}
    req = routes.with_request(df).where("request_id = 1").first().request
    assert (req.origin.query, req.destination.query, req.travelMode) == ("a", "b", "DRIVING")


def test_sql_over_views(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    assert sql_over_views(spark, {"numbers_view": a}, "SELECT sum(x) AS s FROM numbers_view").first().s == 3


def test_date_validity_matches_the_formatter(spark):
    # Calendar edge cases: leap years, month and day ranges, year 0000 and 9999.
    texts = ["01/01/0000", "02/29/1900", "02/29/2000", "02/29/2024", "02/29/2023", "13/01/2020",
             "00/10/2020", "12/00/2020", "04/31/2020", "12/31/9999", "01/01/0001", "12/31/2019"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = df.select(parse_date("d").cast("string").alias("a"),
                    F.try_to_date("d", "MM/dd/yyyy").cast("string").alias("b")).collect()
    assert [r.a for r in got] == [r.b for r in got]

"""Cleaning operators for raw complaint records.

Each operator is ``DataFrame -> DataFrame`` and lazy. The full cleaning job is
their composition in a fixed order: label statistics are taken after the
position filter and before the suspect-age filter, and repeated ids are
counted over the whole input before any other filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions.dates import parse_date
from blotter.session import broadcast_if_small

# Largest per-code label table that is broadcast; beyond it the join shuffles.
MAX_BROADCAST_CODES = 1_000_000
# Largest table of repeated keys that is broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def project_complaints(df: DataFrame, columns: Iterable[str] = presets.CLEAN_COLUMNS) -> DataFrame:
    """Keep the analysis columns (the 19 of the clean table by default)."""
    return df.select(*columns)


def keep_unique_keys(df: DataFrame, key: str = "CMPLNT_NUM") -> DataFrame:
    """Keep rows whose key is non-NULL and occurs exactly once in ``df``.

    Every copy of a repeated key drops, exact copies included; this is not
    ``dropDuplicates``. Keys are counted with a partial aggregation over the
    key column alone, so a key held by a third of all rows is combined on the
    map side. The repeated keys are few; they are saved once, and while they
    fit a broadcast no row is shuffled to drop them.
    """
    return df.where(F.col(key).isNotNull()).join(repeated_keys(df, key), on=key, how="left_anti")


def repeated_keys(df: DataFrame, key: str = "CMPLNT_NUM") -> DataFrame:
    """The keys that occur more than once, saved, and marked for broadcast while they are few."""
    repeated = (
        df.select(key).where(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(key)
    )
    return broadcast_if_small(repeated, MAX_BROADCAST_KEYS)


def filter_valid_date(df: DataFrame, col: str = "CMPLNT_FR_DT") -> DataFrame:
    """Keep rows whose date text parses as exactly ``MM/dd/yyyy``."""
    return df.where(parse_date(col).isNotNull())


def in_box(
    lat: str = "Latitude",
    lon: str = "Longitude",
    lat_range: tuple[float, float] = presets.CLEAN_LAT_RANGE,
    lon_range: tuple[float, float] = presets.CLEAN_LON_RANGE,
) -> Column:
    """Whether a position lies inside the inclusive box; NULL for a NULL position."""
    return F.col(lon).between(*lon_range) & F.col(lat).between(*lat_range)


def filter_bbox(
    df: DataFrame,
    lat: str = "Latitude",
    lon: str = "Longitude",
    lat_range: tuple[float, float] = presets.CLEAN_LAT_RANGE,
    lon_range: tuple[float, float] = presets.CLEAN_LON_RANGE,
) -> DataFrame:
    """Keep positions inside the inclusive box; NULL positions drop."""
    return df.where(in_box(lat, lon, lat_range, lon_range))


def filter_domain(df: DataFrame, col: str, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose value is in the allow-list; NULL drops."""
    return df.where(F.col(col).isin(list(allowed)))


def fill_null(df: DataFrame, col: str, value: str = presets.UNKNOWN, out: str | None = None) -> DataFrame:
    """Replace SQL NULL by ``value`` in ``col`` (or in a new column ``out``).

    The text ``(null)`` is an ordinary value here and stays.
    """
    return df.withColumn(out or col, F.coalesce(F.col(col), F.lit(value)))


def replace_sentinel(
    df: DataFrame,
    cols: Iterable[str] = ("SUSP_AGE_GROUP", "SUSP_RACE"),
    old: str = presets.NULL_TEXT,
    new: str = presets.UNKNOWN,
) -> DataFrame:
    """Replace the exact text ``old`` by ``new`` in ``cols``; SQL NULL stays."""
    cols = list(cols)
    return df.withColumns({c: F.when(F.col(c) == old, F.lit(new)).otherwise(F.col(c)) for c in cols})


def label_mapping(mapping: Mapping[int, str]) -> Column:
    """A literal map column from codes to labels."""
    pairs = []
    for code, label in mapping.items():
        pairs += [F.lit(int(code)), F.lit(label)]
    return F.create_map(*pairs)


def override_labels(
    df: DataFrame,
    code: str = "KY_CD",
    label: str = "OFNS_DESC",
    mapping: Mapping[int, str] = presets.LABEL_OVERRIDES,
) -> DataFrame:
    """Force the label of the listed codes; other codes keep their label."""
    forced = F.try_element_at(label_mapping(mapping), F.col(code))
    return df.withColumn(label, F.coalesce(forced, F.col(label)))


def label_stats(df: DataFrame, code: str = "KY_CD", label: str = "OFNS_DESC") -> DataFrame:
    """Per code: the number of distinct labels and the canonical label.

    ``n_labels`` counts distinct non-NULL labels, the text ``(null)``
    included, compared exactly. ``canonical`` is the greatest label in byte
    order that is neither NULL nor ``(null)``; it is NULL when there is none.
    Distinct (code, label) pairs are formed first with a partial aggregation,
    so a code holding a large share of rows costs one small row per task.
    """
    pairs = df.select(code, label).where(F.col(label).isNotNull()).distinct()
    return pairs.groupBy(code).agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.max(F.when(F.col(label) != presets.NULL_TEXT, F.col(label))).alias("canonical"),
    )


def canonical_labels(df: DataFrame, code: str = "KY_CD", label: str = "OFNS_DESC") -> DataFrame:
    """Per code, its greatest real label (neither NULL nor ``(null)``)."""
    return (
        df.where(F.col(label).isNotNull() & (F.col(label) != presets.NULL_TEXT))
        .groupBy(code).agg(F.max(label).alias("canonical"))
    )


def repair_labels(
    df: DataFrame,
    code: str = "KY_CD",
    label: str = "OFNS_DESC",
    keep_n_labels: int | None = 2,
) -> DataFrame:
    """Restrict codes by label count and replace ``(null)`` labels.

    With ``keep_n_labels`` set, only codes having exactly that many distinct
    labels (before repair) survive and NULL codes drop. With ``None`` every
    code stays, a NULL code included. In both cases ``(null)`` becomes the
    code's canonical label (NULL when it has none) and NULL labels stay NULL.
    The per-code table is broadcast when small, else joined by shuffle.
    """
    if keep_n_labels is None:
        stats = canonical_labels(df, code, label)
    else:
        stats = label_stats(df, code, label).where(F.col("n_labels") == keep_n_labels)
    stats = broadcast_if_small(stats.select(code, "canonical"), MAX_BROADCAST_CODES)
    if keep_n_labels is not None:
        joined = df.join(stats, on=code, how="inner")
    else:
        joined = df.join(stats, on=df[code].eqNullSafe(stats[code]), how="left").drop(stats[code])
    repaired = F.when(F.col(label) == presets.NULL_TEXT, F.col("canonical")).otherwise(F.col(label))
    return joined.withColumn(label, repaired).drop("canonical").select(*df.columns)


def clean_light(raw: DataFrame) -> DataFrame:
    """Every raw row and column, plus ``SUSP_RACE_UPDATED`` with NULL as UNKNOWN."""
    return fill_null(raw, "SUSP_RACE", presets.UNKNOWN, out="SUSP_RACE_UPDATED")


def clean_complaints(raw: DataFrame, corrected: bool = False) -> DataFrame:
    """The full cleaning job.

    Default (as the job has always run): keep singleton ids with a valid start
    date, keep positions in the city box, keep offense codes with exactly two
    labels and repair ``(null)`` labels, keep the allowed suspect ages (NULL
    drops, ``(null)`` stays) and turn ``(null)`` into UNKNOWN in suspect age and
    race.

    ``corrected=True`` gives the intended cleaning: every offense code stays,
    the five label overrides apply, and NULL suspect race and age become
    UNKNOWN (so NULL ages survive the age filter).
    """
    df = project_complaints(raw)
    df = keep_unique_keys(df, "CMPLNT_NUM")
    df = filter_valid_date(df, "CMPLNT_FR_DT")
    df = filter_bbox(df)
    df = repair_labels(df, "KY_CD", "OFNS_DESC", keep_n_labels=None if corrected else 2)
    if corrected:
        df = override_labels(df)
        df = fill_null(df, "SUSP_RACE")
        df = fill_null(df, "SUSP_AGE_GROUP")
    df = filter_domain(df, "SUSP_AGE_GROUP", presets.SUSPECT_AGE_ALLOWED)
    df = replace_sentinel(df, ("SUSP_AGE_GROUP", "SUSP_RACE"))
    return df


def dropped_complaints(raw: DataFrame) -> DataFrame:
    """Every raw row that :func:`clean_complaints` drops, unchanged, with the first ``reason`` that applies.

    In order: ``missing id``, ``repeated id``, ``start date``, ``position``, ``offense code`` (none, or not exactly two
    labels among the rows left so far) and ``suspect age``. Together with the clean rows they are all raw rows.
    """
    marked = raw.join(repeated_keys(raw).withColumn("_repeated", F.lit(True)), "CMPLNT_NUM", "left")
    marked = marked.withColumn("_early", F.when(F.col("CMPLNT_NUM").isNull(), "missing id")
                               .when(F.col("_repeated"), "repeated id")
                               .when(parse_date("CMPLNT_FR_DT").isNull(), "start date")
                               .when(~F.coalesce(in_box(), F.lit(False)), "position"))
    codes = label_stats(marked.where("_early is null")).where("n_labels = 2 and KY_CD is not null")
    codes = broadcast_if_small(codes.select("KY_CD", F.lit(True).alias("_kept")), MAX_BROADCAST_CODES)
    allowed = F.coalesce(F.col("SUSP_AGE_GROUP").isin(list(presets.SUSPECT_AGE_ALLOWED)), F.lit(False))
    reason = F.coalesce("_early", F.when(F.col("_kept").isNull(), "offense code").when(~allowed, "suspect age"))
    return marked.join(codes, "KY_CD", "left").select(*raw.columns, reason.alias("reason")).where("reason is not null")

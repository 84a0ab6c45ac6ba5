"""Differences between two deliveries of the same table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import checkpointed

# The table of bits has 2**_SLOT_BITS numbers of 64 bits.
_SLOT_BITS = 21


def compare_exports(earlier: DataFrame, later: DataFrame, key: str = "CMPLNT_NUM") -> DataFrame:
    """``key, change, changed_columns`` for every key whose distinct rows differ between the exports.

    ``change`` is ``added``, ``removed`` or ``changed``. ``changed_columns`` names the differing columns, in table
    order, where a changed key has one distinct row in each export; otherwise it is NULL. Row order and copies don't
    matter, NULL equals NULL, and rows without a key are left out. Both exports need the same columns.

    Most rows are the same in both exports, so keys are first compared by a 64-bit hash of their rows. Whole rows are
    shuffled only for the keys that both exports have and whose hashes differ. The exports are put on top of each other
    and grouped instead of joined: copies combine before they are shuffled, so a key with very many of them is no burden.
    """
    columns = earlier.columns
    mark = lambda df, old: df.select(*columns, F.lit(old).alias("_old"), F.lit(not old).alias("_new"))
    both = mark(earlier, True).unionByName(mark(later, False)).where(F.col(key).isNotNull())

    # A hash passes over NULLs, so it takes their places too.
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    hashed = both.select(key, "_old", F.xxhash64(*columns, missing).alias("_hash"))
    was, now = F.when(F.col("_old"), F.col("_hash")), F.when(~F.col("_old"), F.col("_hash"))
    keys = hashed.groupBy(key).agg(F.min(was).alias("_was"), F.max(was).alias("_was1"), F.min(now).alias("_is"), F.max(now).alias("_is1"))
    change = F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed")
    same = (F.col("_was") == F.col("_was1")) & (F.col("_is") == F.col("_is1")) & (F.col("_was") == F.col("_is"))
    keys = checkpointed(keys.where(change.isNotNull() | ~same).select(key, change.alias("change")))
    one_sided = keys.where("change is not null").withColumn("changed_columns", F.lit(None).cast("array<string>"))
    return one_sided.unionByName(_changed(_rows_of(both, keys.where("change is null"), key), columns, key))


def _rows_of(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows of the ``keys`` and some others, picked without a shuffle.

    The keys' hashes are marked in a table of bits whose size doesn't grow with them, which is broadcast.
    """
    place = F.xxhash64(key)
    slot, bit = F.shiftrightunsigned(place, 64 - _SLOT_BITS), place.bitwiseAND(F.lit(63)).cast("int")
    marked = keys.select(slot.alias("_slot"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    bits = marked.groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    met = (slot == F.col("_slot")) & (F.getbit("_bits", bit) == 1)
    return rows.join(F.broadcast(bits), met, "left_semi")


def _changed(both: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """The keys that both exports have with different rows."""
    rows = both.groupBy(*columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    row = F.struct(*columns)
    keys = rows.groupBy(key).agg(
        F.count(F.when(F.col("_old"), 1)).alias("_n_old"), F.count(F.when(F.col("_new"), 1)).alias("_n_new"),
        F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"),
        F.max(F.when(F.col("_old"), row)).alias("_was"), F.max(F.when(F.col("_new"), row)).alias("_is"))
    names = F.filter(F.array(*[
        F.when(~F.col("_was")[c].eqNullSafe(F.col("_is")[c]), F.lit(c)) for c in columns]), lambda name: name.isNotNull())
    single = (F.col("_n_old") == 1) & (F.col("_n_new") == 1)
    changed = keys.where("_differs and _n_old > 0 and _n_new > 0")
    return changed.select(key, F.lit("changed").alias("change"), F.when(single, names).alias("changed_columns"))

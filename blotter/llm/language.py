"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit weighs the
character n-grams of a text and says how firmly it leans to 0 or 1. The language
whose codeword loses least against all leanings wins: a classifier that errs on one
bit is outvoted by the others. How clearly the best codeword beats the rest is the
score; below ``AMBIGUOUS`` a text counts as belonging to no single language.

Classifiers are naive Bayes over hashed n-grams of two to four bytes. They are fitted
on at most about ``per_language`` labelled documents of each language, chosen by a hash of
their id; counts are made on the executors, so only tables of fixed size reach the driver.

Defined results: a text that is null or has no letter is ``und`` with score 0; so is
every text when nothing is labelled; with one language learned, all others get it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import blocks, text_bytes

UNDETERMINED = "und"
AMBIGUOUS = 0.5
BUCKETS = 1 << 15
GRAMS = (2, 3, 4)
#: Leanings are means over a text's n-grams times this many n-grams at most.
EVIDENCE = 60.0
#: ASCII letters in lower case, all other ASCII as a space, bytes of other characters as they are.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:0x80] = 0x20
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a block of texts: their buckets and the text of each."""
    data, offsets = text_bytes(texts)
    symbols = _LETTERS[data].astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    found, rows = [], []
    for n in GRAMS:
        size = len(symbols) - n + 1
        if size <= 0:
            continue
        code = np.full(size, n, np.uint32)
        for i in range(n):
            code = (code ^ symbols[i : i + size]) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
        inside = row[:size] == row[n - 1 : n - 1 + size]
        found.append(code[inside] % np.uint32(BUCKETS))
        rows.append(row[:size][inside])
    if not found:
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    return np.concatenate(found), np.concatenate(rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language over one partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in blocks(batches):
        buckets, row = gram_buckets(batch.column("text"))
        langs = np.asarray(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            own = buckets[(langs == lang)[row]]
            counts[lang] = counts.get(lang, 0) + np.bincount(own, minlength=BUCKETS)
    for lang, total in counts.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": pa.array([total], pa.list_(pa.int64()))})


def codewords(n: int, seed: int = 3) -> np.ndarray:
    """Codewords of -1 and 1 for ``n`` classes, one row each.

    Up to seven classes get every way to split them in two, which keeps all rows
    equally far apart; more get random bits, enough of them to stay far apart.
    """
    if n <= 7:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return np.where(splits[None] >> np.arange(n)[:, None] & 1, 1, -1)
    bits = np.random.default_rng(seed).integers(0, 2, (n, 15 * int(np.ceil(np.log2(n)))))
    mixed = (bits.min(axis=0) == 0) & (bits.max(axis=0) == 1)
    return 2 * bits[:, mixed] - 1


@dataclass
class LanguageModel:
    """Languages, their codewords, and the n-gram weights of each bit's classifier."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def losses(self, texts: pa.Array) -> np.ndarray:
        """How badly each language's codeword fits each text (texts x languages)."""
        buckets, row = gram_buckets(texts)
        n = np.bincount(row, minlength=len(texts))
        lean = np.stack(
            [np.bincount(row, w[buckets], minlength=len(texts)) for w in self.weights] or [np.zeros(len(texts))], axis=1
        )
        lean *= (EVIDENCE / (EVIDENCE + n))[:, None]
        code = self.code if self.code.shape[1] else np.zeros((len(self.languages), 1))
        return np.stack([np.logaddexp(0, -lean * bits).mean(axis=1) for bits in code], axis=1)


def fit_languages(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of at most about ``per_language`` rows of each language."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language, as the model itself has; texts stay where they are.
    sample = known.join(F.broadcast(sizes), "lang").where(share * F.col("_n") < per_language).select("lang", "text")
    parts = sample.repartition(8).mapInArrow(_count, "lang string, counts array<long>").toArrow()
    totals: dict[str, np.ndarray] = {}
    for lang, counts in zip(parts["lang"].to_pylist(), parts["counts"], strict=True):
        totals[lang] = totals.get(lang, 0) + np.asarray(counts.values)
    languages = sorted(totals)
    code = codewords(len(languages))
    if not languages:
        return LanguageModel([], code, np.zeros((0, BUCKETS)))
    rates = np.stack([(totals[lang] + 0.5) / (totals[lang].sum() + 0.5 * BUCKETS) for lang in languages])
    weights = [np.log(rates[bit > 0].mean(axis=0) / rates[bit < 0].mean(axis=0)) for bit in code.T]
    return LanguageModel(languages, code, np.stack(weights) if weights else np.zeros((0, BUCKETS)))


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.asarray([*model.languages, UNDETERMINED], object)
        for batch in blocks(batches):
            best, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            if model.languages:
                fit = np.exp(-4 * model.losses(batch.column("text")))
                lettered = np.asarray(batch.column("_lettered"))
                best = np.where(lettered, fit.argmax(axis=1), best)
                score = np.where(lettered, fit.max(axis=1) / fit.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)],
                names=[*batch.schema.names[:-1], "lang_pred", "score"],
            )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); only the text decides them.

    Without ``keep_text`` the result has ``doc_id`` and the two new columns.
    """
    carried = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")] if keep_text else ["doc_id", "text"]
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
    rows = docs.select(*carried, lettered)
    schema = rows.drop("_lettered").schema.add("lang_pred", "string").add("score", "double")
    found = rows.mapInArrow(_predict(model), schema)
    return found if keep_text else found.drop("text")

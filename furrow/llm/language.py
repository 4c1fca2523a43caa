"""Language of a text: first its family, then the language within the family.

Linear support vector machines on character trigrams decide between two classes each, one machine for every pair of
families and one for every pair of languages of a family.  So machines between close languages learn only what tells
these apart, and no language has to be told from distant ones again.

The machines only tell learned languages from each other.  Whether a text is of a learned language at all is decided for
each language by itself, by how likely its trigrams are there, so it doesn't depend on how many languages there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.words import LOWER, row_chunks, text_bytes
from furrow.session import stored

#: Families of related languages; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("tr", "az", "kk", "uz"),
}
#: Trigrams are counted in this many bins.
BINS = 4096
#: Labelled texts used for each language, about.
SAMPLE = 500
#: Feature rows handled together.
ROWS_AT_ONCE = 200
#: Bytes of text predicted together.
CHUNK_BYTES = 1 << 20
UNKNOWN = "und"
#: Bytes of letters: ASCII letters, and all bytes of other characters.
LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
#: Weight of trigrams a language was never seen with, as a share of their chance among all bins.
UNSEEN = 0.1


class Machine(NamedTuple):
    """A linear machine between two classes: above zero is the first."""

    first: str
    second: str
    weights: np.ndarray
    offset: float


class Profile(NamedTuple):
    """How much likelier than by chance a language has each trigram of letters, as logarithms.

    Texts of the language reach a mean of least; the mean of n trigrams strays by spread / sqrt(n).
    """

    weights: np.ndarray
    least: float
    spread: float


class Model(NamedTuple):
    """Families of the learned languages, the machines between families and between languages, and each language's profile."""

    families: dict[str, list[str]]
    machines: list[Machine]
    profiles: list[Profile]


def trigram_bins(data: np.ndarray) -> np.ndarray:
    """The bin of the three bytes from each place on; the last two places have none."""
    low = LOWER[data].astype(np.uint32)
    return ((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761)) >> np.uint32(20)


def letter_trigrams(data: np.ndarray) -> np.ndarray:
    """Whether the three bytes from each place on are all of letters; the last two places have none."""
    letter = LETTER[data]
    return letter[:-2] & letter[1:-1] & letter[2:]


def _features(docs: DataFrame) -> DataFrame:
    """lang, the share of each trigram bin (x), and its share among the trigrams of letters (letters), for labelled texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                data, offsets = text_bytes(part.column("text"))
                shares, letters = np.zeros((2, part.num_rows, BINS), np.float32)
                for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
                    if b - a > 2:
                        bins, of_letters = trigram_bins(data[a:b]), letter_trigrams(data[a:b])
                        shares[row] = np.bincount(bins, minlength=BINS) / (b - a - 2)
                        letters[row] = np.bincount(bins[of_letters], minlength=BINS) / max(of_letters.sum(), 1)
                ends = pa.array(np.arange(part.num_rows + 1) * BINS, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), *(pa.ListArray.from_arrays(ends, pa.array(c.ravel())) for c in (shares, letters))],
                    ["lang", "x", "letters"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, x array<float>, letters array<float>")


def train(docs: DataFrame, sample: int = SAMPLE, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from the rows that have a text and a language, from about sample texts a language at most.

    The sample is taken by a hash of the text, so it is the same on every run.  Copies count once, in the size of a
    language too, so one text with very many copies doesn't push out the others.  With no labelled rows the
    model knows no language; with one, it always predicts that one.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    texts = rows.select("lang", F.xxhash64("text").alias("key")).distinct()
    sizes = {r.lang: r.n for r in texts.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model({}, [], [])
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    limit = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(sample / n))])[F.col("lang")]
    taken = rows.withColumn("key", F.xxhash64("text")).where(share < limit).dropDuplicates(["lang", "key"])
    features = stored(_features(taken))
    known = {lang: family for family, members in FAMILIES.items() for lang in members}
    families: dict[str, list[str]] = {}
    for lang in sorted(r.lang for r in features.select("lang").distinct().collect()):
        families.setdefault(known.get(lang, lang), []).append(lang)
    sides = [(a, b, lang, side) for a, b in combinations(families, 2)
             for side, family in ((1.0, a), (-1.0, b)) for lang in families[family]]
    sides += [(a, b, lang, side) for members in families.values() for a, b in combinations(members, 2)
              for side, lang in ((1.0, a), (-1.0, b))]
    pairs = docs.sparkSession.createDataFrame(sides, "first string, second string, lang string, side double")

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, BINS)

    def fit(rows: pa.Table) -> pa.Table:
        x = matrix(rows["x"])
        weights, offset = separate(x, rows["side"].to_numpy())
        return pa.table({"first": rows["first"][:1], "second": rows["second"][:1], "weights": [weights], "offset": [offset]})

    def describe(rows: pa.Table) -> pa.Table:
        found = profile(matrix(rows["letters"]))
        return pa.table({"lang": rows["lang"][:1], "weights": [found.weights], "least": [found.least], "spread": [found.spread]})

    fitted = (features.drop("letters").join(F.broadcast(pairs), "lang").groupBy("first", "second")
              .applyInArrow(fit, "first string, second string, weights array<double>, offset double").collect())
    described = (features.select("lang", "letters").groupBy("lang")
                 .applyInArrow(describe, "lang string, weights array<double>, least double, spread double").collect())
    return Model(families, [Machine(r["first"], r["second"], np.array(r.weights), r.offset) for r in fitted],
                 [Profile(np.array(r.weights), r.least, r.spread) for r in described])


def profile(letters: np.ndarray) -> Profile:
    """The profile of a language from the trigram shares of its texts, one row each.

    Each text is measured by the profile of the others, as a new text would be.  A quarter of what 95% of them reach
    is asked of a text, so texts on other matters or in two languages still count, and never less than chance.
    """
    def likelier(shares: np.ndarray) -> np.ndarray:
        return np.log((shares * BINS + UNSEEN) / (1 + UNSEEN))

    letters = letters[letters.any(axis=1)].astype(np.float64)
    total, n = letters.sum(axis=0), len(letters)
    mean = total / max(n, 1)
    weights = likelier(mean)
    spread = float(np.sqrt(max(mean @ weights ** 2 - (mean @ weights) ** 2, 0)))
    reached = [row @ likelier(np.maximum(total - row, 0) / (n - 1)) for row in letters] if n > 1 else [0]
    return Profile(weights, max(float(np.quantile(reached, 0.05)) / 4, 0.0), spread)


def separate(x: np.ndarray, side: np.ndarray, penalty: float = 0.01, passes: int = 20) -> tuple[np.ndarray, float]:
    """Weights and offset of the linear support vector machine that tells rows of side 1 from those of side -1.

    Solves the dual problem one row at a time, on features scaled to equal spread.
    """
    spread = x.std(axis=0)
    scale = np.where(spread > 0, 1 / np.where(spread > 0, spread, 1), 0).astype(x.dtype)
    z = x * scale
    norms, most = np.einsum("ij,ij->i", z, z) + 1, 1 / (penalty * len(x))
    dual, w, offset, order = np.zeros(len(x)), np.zeros(z.shape[1], x.dtype), 0.0, np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            new = min(max(dual[i] + (1 - side[i] * (z[i] @ w + offset)) / norms[i], 0), most)
            step = (new - dual[i]) * side[i]
            w += x.dtype.type(step) * z[i]
            offset += step
            dual[i] = new
    return (w * scale).astype(np.float64), float(offset)


def _winners(classes: list[str], margins: dict[tuple[str, str], np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the class that wins its pairs most surely in all, and the certainty of its weakest win."""
    sure = np.ones((rows, len(classes), len(classes)))
    for i, a in enumerate(classes):
        for j, b in enumerate(classes):
            if i < j:
                sure[:, i, j] = 1 / (1 + np.exp(-2 * np.clip(margins.get((a, b), np.zeros(rows)), -30, 30)))
                sure[:, j, i] = 1 - sure[:, i, j]
    best = sure.sum(axis=2).argmax(axis=1)
    return best, sure[np.arange(rows), best].min(axis=1)


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of docs with lang_pred, score (0 to 1) and known added; columns of those names are replaced.

    Every byte of the text counts.  The score is how surely the language won its closest pair, whatever the number of
    languages.  A text that is null or has no letters gets ``und`` and score 0, as do all texts under a model without
    languages.  known tells whether the text is of a learned language at all; if not, lang_pred is the nearest one.
    """
    weights = np.array([m.weights for m in model.machines]).reshape(len(model.machines), BINS).T.astype(np.float32)
    added = ("lang_pred", "score", "known")
    schema = docs.drop(*added).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "known": F.lit(True)}).schema

    def chunk(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = len(offsets) - 1
        bins, sizes = trigram_bins(np.append(data, [0, 0]).astype(np.uint8)), np.maximum(np.diff(offsets) - 2, 0)
        inside = np.flatnonzero(sizes)
        edges = np.stack([offsets[:-1][inside], offsets[:-1][inside] + sizes[inside]], axis=1).ravel()

        def sums(values: np.ndarray) -> np.ndarray:
            total = np.zeros(rows)
            if len(inside):
                total[inside] = np.add.reduceat(np.append(values, 0).astype(np.float64), edges)[::2]
            return total

        margins = {}
        for i, m in enumerate(model.machines):
            margins[m.first, m.second] = sums(weights[bins, i]) / np.maximum(sizes, 1) + m.offset
        best_family, score = _winners(list(model.families), margins, rows)
        best = np.full(rows, UNKNOWN, object)
        for i, members in enumerate(model.families.values()):
            own = best_family == i
            winner, sure = _winners(members, margins, rows)
            best[own] = np.array(members, object)[winner[own]]
            score[own] = np.minimum(score, sure)[own]
        of_letters = letter_trigrams(np.append(data, [0, 0]).astype(np.uint8))
        number, known = sums(of_letters), np.zeros(rows, bool)
        for p in model.profiles:
            # Few trigrams prove little, so a short text may lie further below.
            known |= sums(np.where(of_letters, p.weights[bins], 0)) >= number * p.least - 3 * p.spread * np.sqrt(number)
        return best, score, known

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(text_col)
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            langs, scores, known = np.full(len(text), UNKNOWN, object), np.zeros(len(text)), np.zeros(len(text), bool)
            data, offsets = text_bytes(text)
            if model.families:
                for a, b in row_chunks(offsets, CHUNK_BYTES):
                    langs[a:b], scores[a:b], known[a:b] = chunk(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            langs[~letters], scores[~letters] = UNKNOWN, 0
            kept = [batch.column(n) for n in batch.schema.names if n not in added]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(known & letters)], schema.names)

    return docs.drop(*added).mapInArrow(label, schema)

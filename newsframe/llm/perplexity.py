"""Quality rules with a character n-gram language model.

:func:`fit` counts the character n-grams of every text with Spark and builds a
modified Kneser-Ney model: raw counts at the highest order, numbers of distinct
left neighbours below it, three discounts per order.  Each order is a sorted
array of packed 64-bit keys with log-probabilities and back-off weights beside
it, so a batch of texts is scored with binary searches.

Every counted n-gram is part of the model.  If there are too many for a worker's
memory, the model stays in stored tables: the frequent n-grams are broadcast, and
the rare ones of each text are looked up with a join.

:func:`apply_rules` rejects documents by word and repetition rules and by
perplexity bands: a document's mean negative log-probability must lie between
a lower bound (text that repeats itself) and an upper bound (text unlike the
rest) of its language.

Defined results: a null text counts as empty and has no words; empty and short
texts fail the base rules; a text shorter than the model order has no
perplexity and is judged by the base rules alone; documents without a language
form a language of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.llm.tables import scan_texts, shared, stored
from newsframe.llm.textarrays import Texts, mix, per_text, slices
from newsframe.operators.common import fits_broadcast, widen

ORDER = 4
# Four characters fill a 64-bit key.  Code points up to U+FFFF are told apart; those beyond it
# count as the character with the same low bits.
BITS = 16
# Up to so many n-grams of the highest order are broadcast; lower orders have no more.
IN_MEMORY = 1 << 23
MERGE_EVERY = 8_000_000


def symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Low bits of every code point, and the number of characters before each text."""
    data = texts.data
    lead = (data & 0xC0) != 0x80
    last = np.ones(len(data), bool)
    last[:-1] = lead[1:]
    ends = np.flatnonzero(last)
    low = data[ends].astype(np.int64)
    wide = ~lead[ends]
    before = data[ends[wide] - 1].astype(np.int64)
    low[wide] = ((before & 63) << 6) | (low[wide] & 63)
    longer = np.flatnonzero(wide)[(before & 0xC0) == 0x80]  # three or four bytes
    low[longer] |= (data[ends[longer] - 2].astype(np.int64) & 15) << 12
    return low, np.searchsorted(ends, texts.offsets)


def packed_grams(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams in text order, none across two texts, and offsets by text."""
    chars, offsets = symbols(texts)
    grams = np.zeros(max(0, len(chars) - order + 1), np.int64)
    for k in range(order):
        grams = (grams << BITS) | chars[k : k + len(grams)]
    inside = np.ones(len(grams), bool)
    for k in range(1, order):
        cut = offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(grams))]] = False
    seen = np.concatenate([[0], np.cumsum(inside)])
    return grams[inside], seen[np.minimum(offsets, len(grams))]


def count_grams(docs: DataFrame, order: int = ORDER, text_col: str = "text") -> DataFrame:
    """Count of every character n-gram over all texts: ``gram, n``.

    Tasks add up their own counts first, so the shuffle carries one row for each
    task and distinct n-gram.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate(keys)
            unique, place = np.unique(every, return_inverse=True)
            return unique, np.bincount(place, np.concatenate(counts)).astype(np.int64)

        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                unique, n = np.unique(packed_grams(texts, order)[0], return_counts=True)
                keys.append(unique)
                counts.append(n)
                held += len(unique)
                if held > MERGE_EVERY:
                    unique, n = merged()
                    yield pa.RecordBatch.from_arrays([pa.array(unique), pa.array(n)], names=["gram", "n"])
                    keys, counts, held = [], [], 0
        if held:
            unique, n = merged()
            yield pa.RecordBatch.from_arrays([pa.array(unique), pa.array(n)], names=["gram", "n"])

    parts = widen(docs.select(F.col(text_col))).mapInArrow(run, "gram long, n long")
    return parts.groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """One order of the model: sorted keys and contexts with their log weights."""

    keys: np.ndarray
    logp: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


@dataclass
class Model:
    order: int
    unseen: float
    levels: list[Level]

    def log_probability(self, grams: np.ndarray, order: int | None = None) -> np.ndarray:
        """Log-probability of each packed n-gram's last character after the others."""
        order = order or self.order
        level = self.levels[order - 1]
        found, place = _find(level.keys, grams)
        out = np.full(len(grams), self.unseen)
        out[found] = level.logp[place[found]]
        if order > 1 and not found.all():
            rest = grams[~found]
            known, place = _find(level.contexts, rest >> BITS)
            lower = self.log_probability(rest & ((1 << BITS * (order - 1)) - 1), order - 1)
            lower[known] += level.backoff[place[known]]
            out[~found] = lower
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.searchsorted(keys, wanted)
    if not len(keys):
        return np.zeros(len(wanted), bool), place
    np.minimum(place, len(keys) - 1, out=place)
    return keys[place] == wanted, place


def _discounts(times: dict[int, int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more."""
    n = [times.get(k, 0) for k in range(5)]
    if not all(n[1:]):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[1] / (n[1] + 2 * n[2])
    raw = [0.0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
    return np.clip(raw, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


@dataclass
class LargeModel:
    """The model in stored tables.

    ``levels`` holds each order's ``gram, n, logp`` and ``context, total, left``, and
    ``common`` the n-grams of the highest order that make up a share of at least one
    in ``IN_MEMORY`` of its count, sorted, with their log-probabilities.
    """

    order: int
    unseen: float
    levels: list[tuple[DataFrame, DataFrame]]
    common: tuple[np.ndarray, np.ndarray]

    def log_probability(self, wanted: DataFrame) -> DataFrame:
        """``gram, logp`` for distinct n-grams ``gram`` of the highest order."""
        top = self.levels[-1][0].select("gram", "logp")
        rest = wanted.join(top, "gram", "left_anti").withColumn("logp", F.lit(self.unseen))
        for k, (grams, _) in enumerate(self.levels[:-1], 1):
            rest = rest.withColumn("_key", _suffix(k)).join(
                grams.select(F.col("gram").alias("_key"), F.col("logp").alias("_seen")), "_key", "left")
            rest = rest.select("gram", F.coalesce("_seen", "logp").alias("logp"))
            # What the next order leaves to this one, if it knows the context.
            gram = _suffix(k + 1) if k + 1 < self.order else F.col("gram")
            rest = rest.withColumn("_key", F.shiftright(gram, BITS)).join(
                self.levels[k][1].select(F.col("context").alias("_key"), "left"), "_key", "left")
            left = F.greatest(F.coalesce("left", F.lit(1.0)), F.lit(1e-9))
            rest = rest.select("gram", (F.col("logp") + F.log(left)).alias("logp"))
        return wanted.join(top, "gram").unionByName(rest)


def _suffix(k: int) -> Column:
    """The last ``k`` characters of ``gram``."""
    return F.col("gram").bitwiseAND(F.lit((1 << BITS * k) - 1))


def fit(docs: DataFrame, order: int = ORDER, text_col: str = "text", in_memory: int = IN_MEMORY) -> Model | LargeModel:
    """Count all texts and build the model.

    The driver receives at most ``in_memory`` rows an order, whatever the corpus size.
    """
    level = stored(count_grams(docs, order, text_col), "gram-counts")
    small = fits_broadcast(level, in_memory)
    tables = []
    for k in range(order, 0, -1):
        if k < order:
            level = level.groupBy(_suffix(k).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
            level = level if small else stored(level, "gram-counts")
        discounts = _discounts({r["n"]: r["t"] for r in
                                level.where("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("t")).collect()})
        if small:
            found = level.toArrow()
            keys, n = found["gram"].to_numpy(), found["n"].to_numpy()
            tables.append((keys[np.argsort(keys)], n[np.argsort(keys)], discounts))
        else:
            tables.append((level, discounts))
    return build(tables[::-1]) if small else build_large(tables[::-1], in_memory)


def build_large(tables: list[tuple[DataFrame, np.ndarray]], in_memory: int = IN_MEMORY) -> LargeModel:
    """The model of :func:`build`, computed with joins from the counts of each order."""
    unseen, levels = -float(np.log(1 << BITS)), []
    n = F.col("n")
    for k, (counts, discounts) in enumerate(tables, 1):
        steps = F.array(*[F.lit(float(x)) for x in discounts])
        rows = counts.withColumn("cut", F.least(F.get(steps, F.least(n, F.lit(3)).cast("int")), n)).withColumn(
            "context", F.shiftright("gram", BITS))
        contexts = stored(rows.groupBy("context").agg(
            F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("left")), "gram-contexts")
        rows = rows.join(contexts, "context")
        lower = F.lit(float(np.exp(unseen)))
        if k == 1:
            unseen += float(np.log(max(contexts.first()["left"], 1e-6)))
        else:
            below = levels[-1][0].select(F.col("gram").alias("_key"), F.exp("logp").alias("_lower"))
            rows, lower = rows.withColumn("_key", _suffix(k - 1)).join(below, "_key"), F.col("_lower")
        p = (n - F.col("cut")) / F.col("total") + F.col("left") * lower
        levels.append((stored(rows.select("gram", "n", F.log(p).alias("logp")), "grams"), contexts))
    top = levels[-1][0]
    total = top.agg(F.sum("n")).first()[0]
    found = top.where(n >= total / in_memory).select("gram", "logp").toArrow()
    keys, logp = found["gram"].to_numpy(), found["logp"].to_numpy()
    return LargeModel(len(tables), unseen, levels, (keys[np.argsort(keys)], logp[np.argsort(keys)]))


def build(tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Model:
    """Model from sorted keys, counts and discounts of each order, the lowest first."""
    model = Model(len(tables), -np.log(1 << BITS), [])
    for k, (keys, n, discounts) in enumerate(tables, 1):
        contexts, first, place = np.unique(keys >> BITS, return_index=True, return_inverse=True)
        cut = np.minimum(discounts[np.minimum(n, 3)], n)
        totals = np.add.reduceat(n, first) if len(first) else n
        left = np.add.reduceat(cut, first) / totals if len(first) else cut
        lower = (np.exp(model.log_probability(keys & ((1 << BITS * (k - 1)) - 1), k - 1))
                 if k > 1 else np.full(len(keys), np.exp(model.unseen)))
        p = (n - cut) / totals[place] + left[place] * lower if len(keys) else lower
        if k == 1 and len(left):
            model.unseen += float(np.log(max(left[0], 1e-6)))
        model.levels.append(Level(keys, np.log(p), contexts, np.log(np.maximum(left, 1e-9))))
    return model


def base_counts(texts: Texts) -> list[np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of each text."""
    starts, words = texts.word_spans()
    n_words = np.diff(words)
    data = texts.data
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    first_bytes = (np.arange(256) & 0xC0) != 0x80
    marks = np.isin(np.arange(256), list(b"#*$%&|<>"))
    n_chars = per_text(texts.offsets, (first_bytes & ~space)[data])
    n_symbols = per_text(texts.offsets, marks[data])

    lines, line_hash, owner = texts.line_hashes()
    has_word = np.searchsorted(starts, np.append(lines[1:], len(data))) > np.searchsorted(starts, lines)
    key = mix(line_hash + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[has_word]
    _, first = np.unique(key, return_index=True)
    again = np.ones(len(key), bool)
    again[first] = False
    n_dup_lines = np.bincount(owner[has_word][again], minlength=texts.count)

    hashes = texts.word_hashes(starts)
    repeated = np.zeros(len(hashes) + 2, bool)
    if len(hashes) > 2:
        text_of = np.repeat(np.arange(texts.count), n_words)
        window = mix(hashes[:-2] + text_of[:-2].astype(np.uint64)) * np.uint64(3)
        window = mix(mix(window + hashes[1:-1]) * np.uint64(5) + hashes[2:])
        whole = np.flatnonzero(text_of[:-2] == text_of[2:])
        order = np.argsort(window[whole])
        ranked = window[whole][order]
        same = ranked[1:] == ranked[:-1]
        twice = np.zeros(len(ranked), bool)
        twice[1:] |= same
        twice[:-1] |= same
        at = whole[order[twice]]
        for k in range(3):
            repeated[at + k] = True
    n_repeat = per_text(words, repeated[: len(hashes)])
    return [np.asarray(x, np.int64) for x in (n_words, n_chars, n_symbols, n_dup_lines, n_repeat)]


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def score(docs: DataFrame, model: Model | LargeModel, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the base counts, ``n_grams`` and ``surprise``, the mean negative log-probability.

    Perplexity is ``exp(surprise)``; it is null for texts shorter than the model order.
    """
    if isinstance(model, LargeModel):
        return _score_large(docs, model, text_col, keep_text)
    levels = [(x.keys, x.logp, x.contexts, x.backoff) for x in model.levels]
    get = shared(docs.sparkSession, lambda *parts: Model(*parts[:2], [Level(*x) for x in parts[2]]),
                 model.order, model.unseen, levels)

    def compute():
        lm = get()

        def each(texts: Texts) -> list:
            grams, offsets = packed_grams(texts, lm.order)
            n = np.diff(offsets)
            total = -per_text(offsets, lm.log_probability(grams))
            mean = total / np.maximum(n, 1)
            return [*base_counts(texts), n.astype(np.int64), pa.array(mean, mask=n == 0)]

        return each

    return scan_texts(docs, compute, f"{COUNTS}, n_grams long, surprise double", text_col, keep_text)


def _score_large(docs: DataFrame, model: LargeModel, text_col: str, keep_text: bool) -> DataFrame:
    """:func:`score` with a model in tables: sums over the common n-grams, then a join for the others."""
    get, order = shared(docs.sparkSession, lambda *common: common, *model.common), model.order

    def compute():
        keys, logp = get()

        def each(texts: Texts) -> list:
            grams, offsets = packed_grams(texts, order)
            found, place = _find(keys, grams)
            known = np.zeros(len(grams))
            known[found] = logp[place[found]]
            n = np.diff(offsets)
            rare = np.concatenate([[0], np.cumsum(~found)])[offsets]
            return [*base_counts(texts), n.astype(np.int64), pa.array(-per_text(offsets, known), mask=n == 0),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(grams[~found]))]

        return each

    fields = f"{COUNTS}, n_grams long, surprise double, _rare array<long>"
    scanned = stored(scan_texts(docs, compute, fields, text_col, keep_text).withColumn(
        "_row", F.monotonically_increasing_id()), "scanned")
    rare = scanned.select("_row", F.explode("_rare").alias("gram"))
    sums = rare.join(model.log_probability(rare.select("gram").distinct()), "gram").groupBy("_row").agg(
        F.sum("logp").alias("_logp"))
    total = F.col("surprise") - F.coalesce("_logp", F.lit(0.0))
    return scanned.drop("_rare").join(sums, "_row", "left").withColumn(
        "surprise", total / F.greatest("n_grams", F.lit(1))).drop("_row", "_logp")


def apply_rules(scored: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                spread: float = 5.0, slack: float = 1.2, lang_col: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to scored documents.

    A language's band is centred on the median surprise of its documents that
    pass the base rules.  It reaches ``spread`` times their median absolute
    deviation to either side, and further for short texts, whose mean varies
    more: by ``slack / sqrt(n_grams)``.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = scored.withColumn("base_failed", failed)
    sound = judged.where("NOT base_failed AND surprise IS NOT NULL")
    lang = F.col(lang_col).alias("_lang")
    centre = sound.groupBy(lang).agg(F.percentile_approx("surprise", 0.5, 10000).alias("_centre"))
    near = sound.join(centre, F.col(lang_col).eqNullSafe(F.col("_lang")))
    bands = near.groupBy("_lang").agg(
        F.first("_centre").alias("_centre"),
        F.percentile_approx(F.abs(F.col("surprise") - F.col("_centre")), 0.5, 10000).alias("_spread"))
    bands = stored(bands, "bands")
    out = judged.join(F.broadcast(bands) if fits_broadcast(bands, 100_000) else bands, F.col(lang_col).eqNullSafe(F.col("_lang")), "left")
    width = spread * F.col("_spread") + slack / F.sqrt(F.col("n_grams"))
    inside = F.abs(F.col("surprise") - F.col("_centre")) <= width
    return out.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop(
        "_lang", "_centre", "_spread")

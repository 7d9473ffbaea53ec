"""Groups of spelling variants: each word's neighbours at one edit, and the common form it leads to.

Words are points whose coordinates count their letters.  One inserted or deleted letter moves a
point by 1, one replaced letter by 2 (L1 distance), so neighbours lie close together.  A k-d tree
over a sample cuts the space of each word length into boxes, which Spark deals to its tasks; every
word visits the boxes in reach, of its own and the neighbouring lengths.  Within a box a tree over
all its points prunes further, and the order of the letters decides about the pairs that are left.

Counts are written as rows of ones (up to LEVELS per letter), so that a cut of the tree is one bit
and a distance is the number of differing bits.  Higher counts and letters that share a place only
shorten distances, so no neighbour is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrack.llm.columns import slices
from followtrack.session import checkpoint_root

RUN = re.compile("[a-zÀ-ÿ]+")
PLACES, LEVELS = 32, 4  # letters share PLACES coordinates
SAMPLE = 100_000  # words that the boxes are laid out by; all words are searched
BOX = 20_000  # words that a box is to hold
LEAF = 48  # words that are compared directly
FORM = 5  # a form is at least so many times as frequent as its variant


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each run of Latin letters occurs, with A-Z in lower case.  NULL and
    empty texts hold none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch):
                for t in part.column(0).to_pylist():
                    total.update(RUN.findall((t or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(total) > 300_000:
                    yield _counted(total)
                    total = Counter()
        yield _counted(total)

    return df.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(total: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])


def points(words: list[str]) -> np.ndarray:
    """Letter counts of the words as two 64-bit integers each."""
    sizes = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * PLACES + letters % PLACES, minlength=len(words) * PLACES)
    ones = (1 << np.minimum(counts, LEVELS)) - 1
    half = PLACES // 2
    return (ones.reshape(-1, 2, half).astype(np.uint64) << (np.arange(half, dtype=np.uint64) * np.uint64(LEVELS))).sum(axis=2, dtype=np.uint64)


def _bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1, bitorder="little")


def _cut(codes: np.ndarray) -> int | None:
    """The letter count that parts the points most evenly; None if all are equal."""
    ones = _bits(codes).sum(axis=0, dtype=np.int64)
    even = np.minimum(ones, len(codes) - ones)
    return int(even.argmax()) if even.max() else None


def _has(codes: np.ndarray, bit: int) -> np.ndarray:
    return (codes[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1


def _near(codes: np.ndarray, least: np.ndarray, most: np.ndarray, reach: int) -> np.ndarray:
    """Which points are within ``reach`` of the box between the counts ``least`` and ``most``."""
    return np.bitwise_count((least & ~codes) | (codes & ~most)).sum(axis=1) <= reach


def lay_out(codes: np.ndarray, size: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Boxes (least, most) that share out all of space and hold up to ``size`` of the points,
    unless these are equal."""
    full = ~np.uint64(0)
    open_, boxes = [(codes, np.zeros(2, np.uint64), np.full(2, full))], []
    while open_:
        inside, least, most = open_.pop()
        bit = _cut(inside) if len(inside) > size else None
        if bit is None:
            boxes.append((least, most))
            continue
        # More than k of a letter is at least k + 1 ones in its row; no more than k leaves the rest 0.
        word, place, level = bit // 64, bit % 64 // LEVELS * LEVELS, bit % LEVELS
        more, less = least.copy(), most.copy()
        more[word] |= np.uint64(((2 << level) - 1) << place)
        less[word] &= ~np.uint64(((1 << LEVELS) - (1 << level)) << place)
        has = _has(inside, bit)
        open_ += [(inside[has], more, most), (inside[~has], least, less)]
    return boxes


def close_pairs(found: np.ndarray, asked: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (place in ``found``, place in ``asked``) of points within ``reach`` of each other."""
    open_ = [(np.arange(len(found)), np.arange(len(asked)))]
    while open_:
        own, others = open_.pop()
        codes = found[own]
        others = others[_near(asked[others], np.bitwise_and.reduce(codes), np.bitwise_or.reduce(codes), reach)]
        if not len(others):
            continue
        bit = _cut(codes) if len(own) > LEAF else None
        if bit is not None:
            has = _has(codes, bit)
            open_ += [(own[has], others), (own[~has], others)]
            continue
        for at in range(0, len(own), LEAF):
            for start in range(0, len(others), 10_000):
                some, few = others[start : start + 10_000], own[at : at + LEAF]
                apart = np.bitwise_count(found[few][:, None] ^ asked[some][None]).sum(axis=2)
                i, j = np.nonzero(apart <= reach)
                yield few[i], some[j]


def one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by exactly one edit; ``longer`` has as many columns as
    ``shorter`` or one more."""
    n = shorter.shape[1]
    before = np.logical_and.accumulate(longer[:, :n] == shorter, axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((longer[:, longer.shape[1] - n :] == shorter)[:, ::-1], axis=1).sum(axis=1)
    return before + behind == n - 1 if longer.shape[1] == n else before + behind >= n


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def _compare(box: pa.Table) -> pa.Table:
    """Partial figures of the words of one box and its visitors: (word, n_near, form_n, form)."""
    words, ns = box["word"].to_pylist(), box["n"].to_numpy()
    lengths, visits = np.array([len(w) for w in words]), box["visit"].to_numpy()
    codes = points(words)
    own = np.flatnonzero(~visits)
    near = np.zeros(len(words), np.int64)
    # A common order of the words: the most frequent first, then by letters.
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=lambda i: (-ns[i], words[i]))] = np.arange(len(words))
    first = np.full(len(words), len(words), np.int64)
    if len(own):
        length = int(lengths[own[0]])
        held = _letters([words[i] for i in own], length)
        for other in (length, length + 1):
            asked = np.flatnonzero(lengths == other)
            if not len(asked):
                continue
            spelt = _letters([words[i] for i in asked], other)
            for i, j in close_pairs(codes[own], codes[asked], 2 if other == length else 1):
                for at in range(0, len(i), 100_000):
                    a, b = i[at : at + 100_000], j[at : at + 100_000]
                    sure = one_edit(spelt[b], held[a])
                    a, b = own[a[sure]], asked[b[sure]]
                    np.add.at(near, b, 1)
                    np.minimum.at(first, b, rank[a])
                    if other > length:  # the shorter word doesn't visit the longer one's boxes
                        np.add.at(near, a, 1)
                        np.minimum.at(first, a, rank[b])
    found = np.flatnonzero(near)
    by_rank = np.argsort(rank)
    best = by_rank[first[found]]
    return pa.table({
        "word": pa.array([words[i] for i in found], pa.string()), "n_near": pa.array(near[found]),
        "near_n": pa.array(ns[best]), "near": pa.array([words[i] for i in best], pa.string())})


def _visits(words: DataFrame) -> DataFrame:
    """(length, box, visit, word, n): every word in its own box, and as a visitor in all other
    boxes in reach, of its own length and of one letter less."""
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}  # one row per length
    total = max(1, sum(sizes.values()))
    sample = words.orderBy(F.xxhash64("word")).limit(SAMPLE).select("word").toPandas()["word"].tolist()
    by_length: dict[int, list[str]] = {}
    for w in sample:
        by_length.setdefault(len(w), []).append(w)
    share = min(1.0, SAMPLE / total)
    boxes = {n: lay_out(points(some), max(1, BOX * share)) for n, some in by_length.items()}
    shared = words.sparkSession.sparkContext.broadcast(boxes)
    everywhere = [(np.zeros(2, np.uint64), np.full(2, ~np.uint64(0)))]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(0).to_pylist()
            if not listed:
                continue
            codes, lengths = points(listed), np.array([len(w) for w in listed])
            for n in np.unique(lengths).tolist():
                some = np.flatnonzero(lengths == n)
                for length, reach in ((n, 2), (n - 1, 1)):
                    for k, (least, most) in enumerate(shared.value.get(length, everywhere)):
                        there = some[_near(codes[some], least, most, reach)]
                        if not len(there):
                            continue
                        guest = ~_near(codes[there], least, most, 0) if length == n else np.ones(len(there), bool)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(there), length, np.int32)), pa.array(np.full(len(there), k, np.int32)),
                            pa.array(guest), batch.column(0).take(pa.array(there)), batch.column(1).take(pa.array(there)),
                        ], names=["length", "box", "visit", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "length int, box int, visit boolean, word string, n long")


def variants(words: DataFrame) -> DataFrame:
    """For each row of ``words`` (word, n): n_near, the number of other words at one inserted, deleted
    or replaced letter; form and form_n, the most frequent of them (the first in alphabetical order
    among equals) if it is FORM times as frequent as the word; and root, where following the forms
    leads.  Words occur once in ``words``; NULL and empty ones are left out.
    """
    checkpoint_root(words.sparkSession)
    known = words.where("word <> ''").select("word", "n").checkpoint()
    partial = _visits(known).groupBy("length", "box").applyInArrow(_compare, "word string, n_near long, near_n long, near string")
    near = partial.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= FORM * F.col("n")
    found = known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    # Each form is FORM times as frequent, so chains are short; every round doubles the steps taken.
    steps = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return found.join(steps.select("word", "root"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

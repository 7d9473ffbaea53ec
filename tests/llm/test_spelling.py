"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random

import numpy as np

from followtrack.llm import spelling
from followtrack.llm.spelling import one_edit, variants, word_counts


def edits(word: str, letters: str) -> set[str]:
    """Every text at one edit of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    letters, out = "".join(sorted(set("".join(counts)))), {}
    for w, n in counts.items():
        near = edits(w, letters) & counts.keys()
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        out[w] = (n, len(near), best if best and counts[best] >= 5 * n else None)

    def root(w: str) -> str:
        return root(out[w][2]) if out[w][2] else w

    return {w: (n, k, f, counts.get(f), root(w)) for w, (n, k, f) in out.items()}


def test_equals_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BOX", 60)
    monkeypatch.setattr(spelling, "SAMPLE", 1500)
    monkeypatch.setattr(spelling, "LEAF", 8)
    draw = random.Random(4)
    words = {"".join(draw.choices("abcéÿ", k=draw.randint(1, 7))) for _ in range(2500)}
    words |= {"a" * n for n in (40, 41, 43, 3000, 3001)} | {"abcabcabcabc", "abcabcabcabcb"}
    counts = {w: int(10 ** draw.uniform(0, 6)) for w in sorted(words)}
    df = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 1, "x"), ("", 3, "x")], "word string, n long, form string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in variants(df.repartition(5)).collect()}
    assert got == expected(counts)
    assert variants(df.limit(0)).count() == 0


def test_one_edit():
    as_rows = lambda *words: np.array([[ord(c) for c in w] for w in words])
    assert one_edit(as_rows("abcd", "abcd", "abdc"), as_rows("abcd", "abxd", "abcd")).tolist() == [False, True, False]
    assert one_edit(as_rows("aabb", "xabb", "abbx", "axbb", "bbaa"), as_rows(*["abb"] * 5)).tolist() == [True] * 4 + [False]


def test_words_of_texts(spark):
    texts = ["Été ÉTÉ été, l'Étoile_x2y", None, "", "ABC abc AbcĀabc", "word " * 100_000]
    got = {r.word: r.n for r in word_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == {"Été": 1, "ÉtÉ": 1, "été": 1, "l": 1, "Étoile": 1, "x": 1, "y": 1, "abc": 4, "word": 100_000}

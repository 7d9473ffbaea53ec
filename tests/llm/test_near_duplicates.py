"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd

from followtrack.llm.components import components
from followtrack.llm.near_duplicates import document_groups, near_duplicate_groups, super_minhash


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    holders: dict = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    seen = set()
    for ids in holders.values():
        for k, a in enumerate(ids):
            for b in ids[k + 1 :]:
                if (a, b) not in seen:
                    seen.add((a, b))
                    common = len(sets[a] & sets[b])
                    if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                        x, y = sorted((find(a), find(b)))
                        root[y] = x
    return {i: find(i) for i in texts}


def check(rows, texts) -> None:
    want = brute_force(texts)
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_shingles == len(shingles(texts[r.doc_id]))
        assert r.component_id == want[r.doc_id], r
        assert r.kept == (r.doc_id == r.component_id)


def test_made_up_copies_with_edits(spark):
    random.seed(3)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n", 4: "One", 5: "one", 6: "one two", 7: "Été", 8: "été"}
    for size in (30, 90, 300):
        base = [word() for _ in range(size)]
        for _ in range(150):
            copy = list(base)
            for _ in range(random.choice([0, 1, 1, 2, 2, 3, 4, 8])):
                i = random.randrange(len(copy))
                copy[i : i + 1] = random.choice([[word()], [], [word(), word()]])
            texts[len(texts) + 1] = " ".join(copy)
    texts[len(texts) + 1] = " ".join(word() for _ in range(30_000))
    df = spark.createDataFrame(pd.DataFrame({"text": texts.values(), "doc_id": texts.keys()})).repartition(5)
    check(near_duplicate_groups(df).collect(), texts)


def test_documents(spark, data_dir):
    root = str(data_dir / "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    check(document_groups(spark, root).collect(), texts)


def test_odd_rows(spark):
    df = spark.createDataFrame(
        [(None, "a b c", "x"), (5, "a b c", "y"), (5, "a b c", "y"), (3, "A B C", "z")],
        "doc_id long, text string, component_id string")
    got = sorted(near_duplicate_groups(df).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [
        (3, 3, True), (5, 3, False), (5, 3, False), (None, None, True)]
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 201), 1), 400: 400, 500: 400}


def test_signature_agreement_estimates_similarity():
    a, b = np.arange(400, dtype=np.uint64) * 977, np.arange(100, 500, dtype=np.uint64) * 977
    values, owner = np.concatenate([a, b]), np.repeat([0, 1], 400)
    signature = super_minhash(values, owner, 2, 1024)
    assert abs((signature[0] == signature[1]).mean() - 300 / 500) < 0.06

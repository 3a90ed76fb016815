"""The Merkle manifest against a plain construction of the same trees."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fraudscope.llm import manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tree string, place int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars, *_ = row
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree and each leaf's siblings, left and right ones by turns."""
    paths, under = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        parents, below = [], []
        for a in range(0, len(digests), 16):
            run = digests[a:a + 16]
            for k in range(len(run)):
                for own in under[a + k]:
                    paths[own] += ["".join(run[:k]), "".join(run[k + 1:])]
            parents.append(digest(*run))
            below.append([own for group in under[a:a + 16] for own in group])
        digests, under = parents, below
    return digests[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    trees: dict = {}
    for row in rows:
        trees.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf(row, row[1]), row))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for leaves in trees.values():
        leaves.sort(key=lambda item: item[:3])
    made = {name: climb([item[2] for item in trees[name]]) for name in names}
    root, tops = climb([made[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        for (_, _, own, row), path in zip(trees[name], made[name][1]):
            path = path + top
            folded = leaf(row, row[1].lower() if row[1] is not None and row[0] == 3 else row[1])
            for k in range(0, len(path), 2):
                folded = digest(path[k], folded, path[k + 1])
            out.append((row[0], own, made[name][0], root, digest(*path), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 3])    # with blocks of 16 leaves, 300 rows take several rounds
def test_manifest_equals_plain_trees(spark, levels):
    rng = random.Random(5)
    rows = [(i, rng.choice(["Made-up text", "", None, "ÄÖ ß"]), "en", rng.choice(["a"] * 8 + ["b", "é", "", None]), i % 7, "x", 1)
            for i in range(300)]
    rows += [rows[3], (None, None, None, None, None, None, None), (1000, "Alone", None, "only", None, "y", 2)]
    claimed = F.when(F.col("doc_id") == 3, F.lower("text")).otherwise(F.col("text"))
    got = manifest.dataset_manifest(spark.createDataFrame(rows, COLUMNS), claimed, levels).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_a_changed_text_fails_its_proof_alone(spark):
    rows = [(i, f"Text {i}", "en", "s", 6, None, None) for i in range(40)]
    claimed = F.when(F.col("doc_id") == 7, F.lit("text 7")).otherwise(F.col("text"))
    got = manifest.dataset_manifest(spark.createDataFrame(rows, COLUMNS), claimed)
    assert [r["doc_id"] for r in got.where("not verified").collect()] == [7]


def test_empty_table_gives_no_rows(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], COLUMNS)).count() == 0

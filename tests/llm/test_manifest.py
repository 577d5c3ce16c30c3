"""Proofs of a manifest against a plain tree, built level by level."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickbars.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[name] for name in manifest.FIELDS]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and the siblings of each leaf on the way there."""
    proofs, level = [[] for _ in leaves], [(x, [i]) for i, x in enumerate(leaves)]
    while len(level) > 1:
        runs = [level[i : i + 2] for i in range(0, len(level), 2)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i] += [x for j, (x, _) in enumerate(run) if j != k]
        level = [(digest(*(x for x, _ in run)), sum((below for _, below in run), [])) for run in runs]
    return level[0][0], proofs


def expected(rows):
    """doc_id, leaf, subroot, root and digest of the siblings of every row."""
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row.lang].append((row.doc_id is not None, row.doc_id or 0, leaf(row), row.doc_id))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([x[2] for x in sorted(by_lang[lang])]) for lang in langs]
    root, above = tree([subroot for subroot, _ in trees])
    for lang, (subroot, proofs), upper in zip(langs, trees, above):
        for (_, _, own, doc_id), proof in zip(sorted(by_lang[lang]), proofs):
            yield doc_id, own, subroot, root, digest(*proof, *upper)


def proven(docs):
    steps = F.col("steps")
    rows = manifest.prove_rows(docs).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(steps), manifest.fold(F.col("leaf"), steps)
    )
    found = [tuple(row) for row in rows.collect()]
    assert all(row[-1] == row[3] for row in found)
    return sorted((row[:-1] for row in found), key=str)


@pytest.mark.parametrize("n", [1, 2, 5, 700])
def test_proofs_equal_those_of_a_plain_tree(spark, n):
    rows = [(i * 3, f"s{i % 4}", (None, "", "de", "é", "en")[i % 5 if i % 7 else 4], i, f"text {i} é😀") for i in range(n)]
    rows += [(None, None, None, None, None), (None, None, "en", 1, ""), rows[0], rows[0], (1, "s", "lone", 4, "x" * 50_000)][: n - 1]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"steps": F.lit(1), "tree": F.lit("clash")})
    assert proven(docs) == sorted(expected(docs.collect()), key=str)


def test_changed_rows_fail(spark):
    docs = spark.createDataFrame([(i, "s", "en", i, "t") for i in range(9)], DOCS)
    changed = manifest.leaf_digest([F.col(name) if name != "text" else F.lit("u") for name in manifest.FIELDS])
    rows = manifest.prove_rows(docs, changed).select(manifest.fold(F.col("tampered"), F.col("steps")).alias("found"), "root")
    assert rows.where("found = root").count() == 0


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.prove_rows(spark.createDataFrame([], DOCS)).count() == 0

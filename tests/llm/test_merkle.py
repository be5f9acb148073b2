"""The manifest against a plain Python tree. All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wakeline.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The top, and each leaf's list of siblings."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            proofs[leaf] += nodes[k ^ 1:(k ^ 1) + 1]
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [k // 2 for k in at]
    return nodes[0], proofs


@pytest.mark.parametrize("block_levels", [2, 8])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << block_levels)
    rows = [(i * 3, lang, f"né {i}" if i % 5 else None) for lang, n in (("en", 300), ("de", 37), ("é", 1), (None, 4), ("", 2)) for i in range(n)]
    rows += [(None, "de", "no id"), (6, "de", "né 2"), (7, "de", "x" * 100_000)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("tree", F.lit("own")).withColumn("pos", F.lit(1))
    leaves = docs.withColumn("leaf", merkle.row_digest(F.col("id"), F.col("lang"), F.col("text")))
    found = merkle.manifest(leaves, "leaf", "lang", "id")
    assert found.columns == [*leaves.columns, "subroot", "root", "path"]
    found = found.select("id", "lang", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof"),
                         merkle.fold(F.col("leaf"), F.col("path")).alias("folded"), merkle.fold(F.lit("0" * 64), F.col("path")).alias("wrong")).collect()

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: plain_tree([x[2] for x in sorted(trees[lang])]) for lang in langs}
    root, upper = plain_tree([built[lang][0] for lang in langs])
    want = sorted((lang or "-", x[2], built[lang][0], root, digest("".join(own + above)))
                  for lang, above in zip(langs, upper) for x, own in zip(sorted(trees[lang]), built[lang][1]))
    assert sorted((r.lang or "-", r.leaf, r.subroot, r.root, r.proof) for r in found) == want
    assert all(r.folded == root != r.wrong for r in found)


def test_manifest_of_one_and_of_no_row(spark):
    one = spark.createDataFrame([(1, "en", "a" * 64)], "id long, lang string, leaf string")
    row = merkle.manifest(one, "leaf", "lang", "id").first()
    assert (row.subroot, row.root, row.path) == ("a" * 64, "a" * 64, [])
    assert merkle.manifest(one.limit(0), "leaf", "lang", "id").count() == 0

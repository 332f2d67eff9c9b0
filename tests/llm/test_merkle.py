"""Merkle proofs against a tree built node by node. All rows are made up."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from driftload.llm import merkle

SCHEMA = "n bigint, part string, text string, root string, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def written_out(*values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes):
    """The root, and every node's siblings on the way to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            run = i - i % 8
            proof.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes, at = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], proofs


def expected(rows):
    """``(text, proof)`` to subroot and root, for distinct rows."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, sha(written_out(*r[:3]))))
    parts = [list(g) for _, g in groupby(rows, lambda r: r[1])]
    own = [climb([sha(written_out(*r[:3])) for r in part]) for part in parts]
    root, above = climb([subroot for subroot, _ in own])
    return sorted((str(r), subroot, root, p + a) for part, (subroot, proofs), a in zip(parts, own, above) for r, p in zip(part, proofs))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "": 8}, {"a": 513, "é": 600, "b": 512, "z": 2, None: 65}])
def test_proofs_equal_those_of_a_tree_built_node_by_node(spark, sizes):
    rows = [(i if i % 50 else None, part, None if i % 11 == 0 else f"ü{i}", "clashing", "names") for part, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = merkle.row_digest(F.col("n"), F.col("part"), F.col("text"))
    proven = merkle.prove(docs.select("n", "part", "text", leaf.alias("leaf")), "part", "n", "leaf")
    found = proven.withColumn("folded", merkle.fold(F.col("leaf"), F.col("siblings"))).collect()
    assert all(r["folded"] == r["root"] for r in found)
    got = sorted((str((r["n"], r["part"], r["text"], "clashing", "names")), r["subroot"], r["root"], [tuple(s) for s in r["siblings"]]) for r in found)
    # Rows alike in every way are interchangeable, so their proofs may be swapped.
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_a_changed_row_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "en", f"text {i}") for i in range(70)], "n bigint, part string, text string")
    leaf = merkle.row_digest(F.col("text"))
    proven = merkle.prove(docs.select("n", "part", leaf.alias("leaf")), "part", "n", "leaf")
    changed = merkle.fold(F.when(F.col("n") == 33, merkle.row_digest(F.lit("other"))).otherwise(F.col("leaf")), F.col("siblings"))
    assert [r["n"] for r in proven.where(changed != F.col("root")).collect()] == [33]
    assert merkle.prove(docs.limit(0).select("n", "part", leaf.alias("leaf")), "part", "n", "leaf").count() == 0


def test_rows_written_with_their_lengths_never_read_alike(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", None), (None, None), ("1:a", "")]
    digests = spark.createDataFrame(rows, "a string, b string").select(merkle.row_digest(F.col("a"), F.col("b"))).collect()
    assert [d[0] for d in digests] == [sha(written_out(*r)) for r in rows] and len(set(digests)) == len(rows)

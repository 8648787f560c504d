"""The dataset manifest against a tree built row by row in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dockflow.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings before and after it on each level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for own, i in zip(proofs, at):
            run = nodes[i - i % 3:i - i % 3 + 3]
            own.append(("".join(run[:i % 3]), "".join(run[i % 3 + 1:])))
        nodes, at = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


def expected(rows) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(groups[n], key=lambda x: x[:3]), *tree([x[2] for x in sorted(groups[n], key=lambda x: x[:3])]))
             for n in names]
    root, tops = tree([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, proofs), top in zip(trees, tops):
        for (_, _, node, row), proof in zip(own, proofs):
            *others, text = row
            if text and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            seen = leaf(*others, text)
            for before, after in proof + top:
                seen = digest(before + seen + after)
            out.append((row[0], node, subroot, root, digest("".join(b + a for b, a in proof + top)), seen, seen == root))
    return out


@pytest.mark.parametrize("levels", [1, 6])
def test_manifest_report(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = [(i, f"s{i % 7 if i % 3 else 0}", "en", i, f"line {i}\nend" * (i % 4)) for i in range(140)]
    rows += [(1000, None, None, None, None), (1001, "é", "de", 3, "ü\n" * 9000), (1002, "", "de", 3, ""),
             (1002, "", "de", 3, ""), (1003, None, "x", 1, "\n"), (None, "s1", "en", 1, "no id\n")]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.manifest_report(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)


def test_manifest_of_any_table(spark):
    table = spark.createDataFrame([("b", 1, "x"), ("a", 1, "y"), (None, 2, "z")], "root string, tree int, leaf string")
    proofs = manifest.row_proofs(table, manifest.row_hash(F.col("root"), F.col("leaf")), "tree", "root")
    assert proofs.columns == ["row_id", "leaf", "subroot", "root", "proof"]
    assert sorted(r["row_id"] or "" for r in proofs.filter(manifest.folded(F.col("leaf"), F.col("proof"))
                                                           == F.col("root")).collect()) == ["", "a", "b"]
    assert manifest.row_proofs(table.limit(0), manifest.row_hash(F.col("leaf")), "tree", "leaf").count() == 0

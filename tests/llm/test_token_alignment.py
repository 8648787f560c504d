"""Token alignment against a comparison of all token pairs."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from dockflow.llm import token_alignment as T

pytest.importorskip("tokenizers")

TEXTS = ["Hello world", "naïve café – 12.5%", "", None, " \n\t two  spaces ", "<|endoftext|> <s> </s> <unk> [INST]", "日本語 ½ ﬁ 🙂",
         "▁ is changed", "hello world hello world", "a" * 3000 + " " + "the cat sat on it. " * 800, "\x00\x1c\x85"]


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    with (open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b):
        return T.Aligner(a.read(), b.read())


def placed(ids: list[int], names: list[bytes]) -> list[tuple[int, int, int]]:
    ends = np.cumsum([len(names[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def by_hand(aligner, text):
    """Counts, groups and links of one text."""
    sides = aligner.a.exact.encode(" " + (text or ""), add_special_tokens=False).ids, aligner.b.model.encode(text or "")
    whole = (" " + (text or "")).encode()
    if not text or any(b"".join(s.bytes[i] for i in ids) != whole for s, ids in zip((aligner.a, aligner.b), sides)):
        return (0, 0, 0), "", []
    a, b = (placed(ids, side.bytes) for ids, side in zip(sides, (aligner.a, aligner.b)))
    common = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
    groups = [",".join(str(i) for s, _, i in a if at <= s < end) + "|" + ",".join(str(i) for s, _, i in b if at <= s < end)
              for at, end in zip([0, *common], common)]
    return (len(a), len(b), len(groups)), ";".join(groups), [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]


def test_alignment_report(spark, aligner, tmp_path):
    rows = [*enumerate(TEXTS), (None, TEXTS[0]), (0, TEXTS[0])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    own = [by_hand(aligner, text) for _, text in rows]
    held = Counter(pair for *_, links in own for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    want = [(i, *counts, len(links), sha256(groups.encode()).hexdigest() if groups else "",
             sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))
            for (i, _), (counts, groups, links) in zip(rows, own)]
    assert sorted(map(tuple, T.alignment_report(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)


def test_small_chunks_and_no_rows(spark, aligner):
    table = spark.createDataFrame([(t, "x") for t in TEXTS], "text string, groups string")
    whole = T.aligned_documents(table, doc_id="text")
    cut = T.aligned_documents(table.repartition(3), doc_id="text", chunk_pairs=1)
    assert sorted(whole.collect(), key=str) == sorted(cut.collect(), key=str)
    assert {r["doc_id"]: r["groups"] for r in whole.collect()}["Hello world"] == by_hand(aligner, "Hello world")[1]
    assert T.aligned_documents(table.limit(0), doc_id="text").count() == 0


def test_pieces_of_the_merge():
    pick = np.random.default_rng(2)
    for _ in range(100):
        total = int(pick.integers(1, 60))
        a, b = (np.unique(np.r_[pick.integers(1, total + 1, pick.integers(0, 30)), total]) for _ in range(2))
        links, common = T.overlaps(a, b, work=10_000)
        for work in (1, 2, 7):
            again = T.overlaps(a, b, work)
            assert (again[0] == links).all() and (again[1] == common).all()
            assert all(i + j == min(work * k, len(a) + len(b)) for k, (i, j) in enumerate(T.crossings(a, b, work)))
        assert len(links) == len(np.union1d(a, b)) and len(common) == len(np.intersect1d(a, b))

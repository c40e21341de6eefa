"""The Merkle manifest against a tree that is built in memory."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from retailstar.llm import manifest, queries
from tests.llm.odd_rows import frame, rows


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_and_proofs(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node its siblings (before, after) from the bottom."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for place, node in enumerate(at):
            before = nodes[node - 1] if node % 2 else ""
            after = nodes[node + 1] if node % 2 == 0 and node + 1 < len(nodes) else ""
            proofs[place].append((before, after))
            at[place] = node // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(docs: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of documents (doc_id, text, lang, source, n_chars)."""
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, n: digest(*map(value, (i, source, lang, n, text)))
    low = (False, 0)
    groups = sorted({d[2] for d in docs}, key=lambda v: (v is not None, (v or "").encode()))
    members = {g: sorted((d for d in docs if d[2] == g), key=lambda d: ((True, d[0]) if d[0] is not None else low, leaf(*d))) for g in groups}
    inner = {g: root_and_proofs([leaf(*d) for d in members[g]]) for g in groups}
    root, outer = root_and_proofs([inner[g][0] for g in groups])
    out = []
    for g, above in zip(groups, outer, strict=True):
        for doc, below in zip(members[g], inner[g][1], strict=True):
            i, text, lang, source, n = doc
            tampered = n + 1 if n is not None and i is not None and zlib.crc32(str(i).encode()) % 7 == 0 else n
            folded = leaf(i, text, lang, source, tampered)
            for before, after in below + above:
                folded = digest(before, folded, after)
            proof = digest(*(a + b for a, b in below + above))
            out.append((i, leaf(*doc), inner[g][0], root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [12, 2, 1])
def test_same_proofs_as_in_memory(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    langs = ["de", "en", "en", "en", None, "fr" if levels > 1 else "en"]
    docs = [(i * 7 % 101, f"text {i}", langs[i % 6], "s" if i % 4 else None, i if i % 5 else None) for i in range(101)]
    docs += [(500, "alone", "ü", None, 3)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = queries.dataset_manifest(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == expected(docs)
    assert 0 < sum(not r.verified for r in found) < 30


@pytest.mark.parametrize("some", [None, []])
def test_odd_rows(spark, scratch, some):
    frame(spark, some).write.parquet(f"{scratch}/documents.parquet")
    found = queries.dataset_manifest(spark, scratch).collect()
    wanted = [] if some == [] else expected([(r[0], r[1], r[2], r[3], r[4]) for r in rows()])
    assert sorted(map(tuple, found), key=str) == wanted

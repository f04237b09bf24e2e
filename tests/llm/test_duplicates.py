"""Equal, nearly equal and partly equal documents against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from filmlake.llm import exact_duplicates, near_duplicates, repeated_passages


@pytest.mark.parametrize("block_bytes", [64, 64 * 1024])
def test_exact_groups(documents, monkeypatch, block_bytes):
    monkeypatch.setattr(exact_duplicates, "BLOCK_BYTES", block_bytes)
    rows = [(r.doc_id, r.text or "") for r in documents.collect()]
    groups = defaultdict(list)
    for id, text in rows:
        groups[text].append(id)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = [(i, keep[t], len(groups[t]), i == keep[t]) for i, t in rows]
    got = [tuple(r) for r in exact_duplicates.exact_duplicate_groups(documents, "doc_id", "text").collect()]
    assert Counter(got) == Counter(want)


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups(spark, documents):
    got = near_duplicates.near_duplicate_groups(documents, "doc_id", "text").collect()
    rows = [(r.doc_id, brute_fingerprint(r.text)) for r in documents.collect()]
    assert Counter((r[0], r[1] % 2**64) for r in got) == Counter(rows)
    component = {r[0]: r[2] for r in got}
    for (a, x), (b, y) in combinations(rows, 2):
        if (x ^ y).bit_count() <= 4:
            assert component[a] == component[b]
    assert component[0] == component[1] == component[2] == 0  # no words at all
    assert component[11] == component[12] == component[4] == 4  # copies, one in capitals
    assert component[3] == 3
    assert component[None] is None


@pytest.mark.parametrize("max_bits", range(8))
def test_index_finds_every_link(max_bits):
    sets = [set(p) for p in near_duplicates.index_positions(max_bits)]
    for equal in combinations(range(8), 8 - max_bits):
        assert any(s <= set(equal) for s in sets)


def test_links_span_each_group():
    random = np.random.default_rng(3)
    centres = random.integers(0, 2**63, 5, dtype=np.uint64)
    prints = np.unique(np.concatenate([c ^ (np.uint64(1) << random.integers(0, 64, 40, dtype=np.uint64)) for c in centres]))
    a, b = near_duplicates.spanning_links(prints, 4)
    assert (np.bitwise_count(a ^ b) <= 4).all()
    assert len(a) == len(prints) - 5


def test_repeated_passages(documents):
    rows = [(r.doc_id, (r.text or "").split()) for r in documents.collect()]
    starts = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for id, words in rows:
        gone = {j for i in range(len(words) - 34) if starts[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [tuple(r) for r in repeated_passages.remove_repeated_passages(documents, "doc_id", "text", chunk_bytes=5000).collect()]
    assert Counter(got) == Counter(want)
    assert sum(n for _, _, n, _ in want) > 60_000


def test_no_documents(documents):
    none = documents.where("false")
    assert exact_duplicates.exact_duplicate_groups(none, "doc_id", "text").isEmpty()
    assert near_duplicates.near_duplicate_groups(none, "doc_id", "text").isEmpty()
    assert repeated_passages.remove_repeated_passages(none, "doc_id", "text").isEmpty()

"""Phrase mining against counting every phrase one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from filmlake.llm import collocations


def brute(rows, min_count, percent, top, max_words=5):
    counts, total = defaultdict(Counter), Counter()
    for text, language in rows:
        language = language or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[language] += len(words)
            for size in range(1, max_words + 1):
                counts[language].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for language, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in found.items():
            inside = (b for q, b in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * b >= percent * a for b in inside):
                continue
            score, k = min((1000 * a * total[language] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((language, rank, phrase.decode(), -a, l, r, total[language], -score))
    return sorted(out)


@pytest.mark.parametrize("percent", [100, 60])
def test_phrases_equal_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(collocations, "SPLIT_BYTES", 500)
    source = random.Random(4)
    parts = ["New York City", "the", "of", "The", "a\tb", "État", "É", "x.", "end,", "no\nway", "\x1c", "one two three four five six", " ", "日本"]
    rows = [(" ".join(source.choices(parts, k=source.randrange(60))), source.choice(["en", "en", "fr", None])) for _ in range(400)]
    rows += [(None, "en"), ("", None), (". .", "de"), (" ".join(source.choices(parts, k=9000)), "en"), *[rows[0]] * 30]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n long, phrase long")
    got = collocations.collocations(docs, "text", "lang", min_count=20, redundant_percent=percent, top=40)
    want = brute(rows, 20, percent, 40)
    assert sorted(map(tuple, got.collect())) == want
    assert len(want) > 60
    assert collocations.collocations(docs.where("false"), "text", "lang").isEmpty()

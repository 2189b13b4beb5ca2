"""Phrases against plain counting of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vaultline.llm import phrases

SCHEMA = "text string, lang string, words string, n long, pair string, phrase string"


def by_hand(rows, least, best):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(words[i:i + k] for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in candidates.items():
            if any(candidates[q] >= a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q in candidates if len(q) > len(p)):
                continue
            score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["The", "cat", "sat", "on", "a", "mat", "é", "ÉCOLE", "日本", "\xa0", "x-y", "…"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(1, 120))) for _ in range(150)]
    fixed = "once upon a time there was a king "
    texts += [fixed + t for t in texts[:40]] + [None, "", " \n. ", "echo " * 3000, fixed * 30]
    return [(t, rng.choice(["en", "fr", None])) for t in texts]


@pytest.mark.parametrize("crowded", [1_000_000, 20])
def test_equals_counting_by_hand(spark, rows, monkeypatch, crowded):
    monkeypatch.setattr(phrases, "CROWDED", crowded)
    docs = spark.createDataFrame([(t, lang, "w", 1, "p", "q") for t, lang in rows], SCHEMA).repartition(3)
    for least, best in ((12, 2000), (12, 5), (300, 50)):
        got = phrases.mine_phrases(docs, least, best).collect()
        assert sorted(map(tuple, got)) == by_hand(rows, least, best) and got


def test_large_counts_stay_exact(spark):
    a, l, r, n = 3_000_000_019, 50_000_000_021, 4_000_000_007, 9_000_000_000_001
    given = lambda *rows: spark.createDataFrame(rows, "lang string, phrase string, n long")
    row = phrases.score_phrases(given(("en", "u v", a), ("en", "u", l), ("en", "v", r)), given(("en", "", n)).drop("phrase")).first()
    assert (row.a, row.l, row.r, row.n, row.score) == (a, l, r, n, 1000 * a * n // (l * r))


def test_partitions_count_rows_by_weight():
    keys = np.array([[2, 1, 0], [2, 1, 3], [1, 1, 1], [2, 4, 0]])
    found = {(tuple(keys[row, :depth]), size) for row, depth, size in phrases.equal_partitions(keys, np.array([5, 2, 4, 3]), 5)}
    assert found == {((2,), 10), ((2, 1), 7)}


def test_no_texts_give_no_rows(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(None,) * 6], SCHEMA)).count() == 0

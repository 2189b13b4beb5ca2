"""Quality rules: counts against plain Python and what votes lead to."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from vaultline.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark):
    rng = random.Random(4)
    texts = ["", None, " \n\t", "a", "a a a a", "x\n\nx\r\nx", "é b 😀 # <b>", *(
        "".join(rng.choice(["a", "b", "cc", "#"]) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(rng.randrange(60))) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in rules.judge_quality(docs).collect():
        n = counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0]) and not (r.base_failed and r.kept)


def good(weights, *votes):
    """Posterior of a document with these votes and good ones from all other rules."""
    odds = sum(w[v] for w, v in zip(weights, [*votes, *[rules.GOOD] * (len(weights) - len(votes))]))
    return 1 / (1 + math.exp(-odds))


@pytest.mark.parametrize("scale", [1, 1000, 1_000_000])
def test_doubt_is_outvoted_and_a_clear_defect_is_not(scale):
    clean = (rules.GOOD,) * len(rules.RULES)
    pattern = lambda *votes: (*votes, *clean[len(votes):])
    weights = rules.learn_rule_weights([(clean, 85 * scale), (pattern(rules.BAD), 7 * scale), (pattern(rules.GOOD, rules.DOUBTFUL), 8 * scale)])
    assert good(weights) > 0.8 and good(weights, rules.BAD) < 0.2
    assert good(weights, rules.DOUBTFUL) > 0.5 and good(weights, rules.GOOD, rules.DOUBTFUL) > 0.5
    assert good(weights, rules.DOUBTFUL, rules.GOOD, rules.DOUBTFUL) < 0.5  # several doubts add up
    assert good(weights, *[rules.ABSTAINS] * len(weights)) == 0.5


def test_a_doubtful_text_is_kept(spark):
    # Made-up text: sentences of 60 words, which one rule finds doubtful.
    text = " ".join(f"word{i}" + ("." if i % 60 == 59 else "") for i in range(600))
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    rows = rules.judge_quality(docs).select("vote_no_sentences", "kept").distinct().collect()
    assert [tuple(r) for r in rows] == [(rules.DOUBTFUL, True)]

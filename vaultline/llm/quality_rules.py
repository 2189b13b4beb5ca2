"""Document quality by weak supervision.

Simple rules vote good or bad on a document, or abstain.  No rule is trusted as it is: expectation
maximisation over the vote patterns of the whole corpus estimates how often each rule votes each
way on good and on bad documents, and a document is kept by its posterior probability of being
good.  One doubtful vote is outvoted by good ones, while several together or a strong one are not, unlike
in a filter that wants every rule passed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import SPACES, stored, text_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule: a share, the value up to which it votes good, and the value from which it votes bad.  In
# between it votes doubtful.  It abstains where the share has no base.
RULES = {
    "symbols": ("n_symbols / nullif(n_words, 0)", 0.05, 0.3),
    "capitals": ("n_capitals / nullif(word_chars, 0)", 0.1, 0.4),
    "repeated_words": ("n_repeat_words / nullif(n_words, 0)", 0.3, 0.5),
    "repeated_lines": ("n_dup_lines / nullif(n_lines, 0)", 0.4, 0.9),
    "long_words": ("word_chars / nullif(n_words, 0)", 9.0, 14.0),
    "no_sentences": ("n_words / (n_stops + 1)", 40.0, 100.0),
}
BAD, DOUBTFUL, ABSTAINS, GOOD = -2, -1, 0, 1
# How rules vote on good and on bad documents before any are seen, worth PRIOR_WEIGHT times the corpus.
# A prior of fixed size fades as a corpus grows; a frequent defect that never meets another is then
# taken for a trait of good documents.
VOTES_ON_GOOD = {BAD: 0.002, DOUBTFUL: 0.05, GOOD: 0.948}
VOTES_ON_BAD = {BAD: 0.2, DOUBTFUL: 0.15, GOOD: 0.65}
PRIOR_WEIGHT = 2


def _count_repeated(rows: DataFrame) -> DataFrame:
    """Replace ``windows``, the hashes of all 3-word windows, by the number of words in repeated ones.

    Each step is a column of its own, since an expression inside a lambda is computed per element.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = rows.withColumn("placed", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    same = lambda w, k: F.coalesce(w["h"] == F.get("placed", k)["h"], F.lit(False))
    starts = placed.withColumn("starts", F.sort_array(F.transform(F.filter("placed", lambda w, k: same(w, k - 1) | same(w, k + 1)), lambda w: w["i"]))).drop("placed")
    # A window covers three words, fewer where the next one begins inside it.
    covers = F.transform("starts", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - p, F.lit(3))))
    return starts.withColumn("n_repeat_words", F.coalesce(F.aggregate(covers, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")).drop("starts")


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Counts over whole texts, one row per document; null texts count as empty.

    n_words and word_chars (words and their code points), n_symbols, n_lines and n_dup_lines (lines
    with a word, and those equal to an earlier one), n_repeat_words (words in 3-word windows found
    twice or more), n_capitals and n_stops (sentence ends).  Columns named in ``carry`` come along
    as ``carried_`` and their name.
    """
    kept = [f"carried_{c}" for c in carry]
    split = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"), *(F.col(c).alias(f"carried_{c}") for c in carry)).select(
        "id", "text", *kept, F.array_remove(F.split("text", SPACES), "").alias("words"), F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    return _count_repeated(split.select(
        "id", *kept, F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count("[#*$%&|<>]").alias("n_symbols"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        count("[A-ZÀ-ÖØ-Þ]").alias("n_capitals"), count("[.!?\u3002\uFF01\uFF1F\u0964\u061F\u06D4]").alias("n_stops"),
        F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))), 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows")))


def votes(statistics: DataFrame) -> DataFrame:
    """Add one vote per rule: GOOD, DOUBTFUL, BAD, or ABSTAINS where the share has no base."""
    return statistics.select("*", *(
        F.expr(f"CASE WHEN {share} >= {bad} THEN {BAD} WHEN {share} <= {good} THEN {GOOD} WHEN {share} IS NULL THEN {ABSTAINS} ELSE {DOUBTFUL} END").alias(f"vote_{name}")
        for name, (share, good, bad) in RULES.items()))


def learn_rule_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[dict[int, float]]:
    """Expectation maximisation over vote patterns and their counts.

    Returns, per rule, each vote's log likelihood ratio of a good document; an abstention says
    nothing.  Good and bad count as equally likely before the votes, so that a rare defect is not
    outvoted by the mass of clean documents.
    """
    beliefs, prior = (VOTES_ON_GOOD, VOTES_ON_BAD), PRIOR_WEIGHT * sum(n for _, n in patterns)
    weights = [{ABSTAINS: 0.0} | {v: math.log(VOTES_ON_GOOD[v] / VOTES_ON_BAD[v]) for v in VOTES_ON_GOOD} for _ in RULES]
    for _ in range(rounds if prior else 0):
        seen = [[{v: prior * share for v, share in belief.items()} for _ in RULES] for belief in beliefs]
        for pattern, n in patterns:
            good = 1 / (1 + math.exp(-sum(w[v] for w, v in zip(weights, pattern))))
            for rule, vote in enumerate(pattern):
                if vote != ABSTAINS:
                    seen[0][rule][vote] += good * n
                    seen[1][rule][vote] += (1 - good) * n
        weights = [{ABSTAINS: 0.0} | {v: math.log(g[v] / sum(g.values())) - math.log(b[v] / sum(b.values())) for v in g} for g, b in zip(*seen)]
    return weights


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Statistics, votes, the posterior probability ``good`` and the verdict ``kept`` per document.

    ``base_failed`` marks texts below ``MIN_WORDS`` words or with more than ``MAX_REPEAT_PERCENT``
    percent of words in repeated 3-word windows; they are never kept.  Rows are kept one to one,
    repeated and null ids included.
    """
    voted = stored(votes(text_statistics(docs, id_column, text_column, carry)), "quality-votes")
    names = [f"vote_{r}" for r in RULES]
    # At most four to the power of the number of rules.
    patterns = [(tuple(row[n] for n in names), row["n"]) for row in voted.groupBy(*names).agg(F.count("*").alias("n")).collect()]
    weights = learn_rule_weights(patterns)
    odds = F.lit(0.0)
    for name, weight in zip(names, weights):
        odds = odds + F.element_at(F.create_map(*(F.lit(x) for pair in weight.items() for x in pair)), F.col(name))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return voted.withColumn("good", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good") >= 0.5)).withColumnRenamed("id", id_column)

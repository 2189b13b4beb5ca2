"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike symbols, spaces between letters, or repeated letters.  Each
suspicious word is treated as a noisy copy of a plain one: a lattice holds the letters every
character may stand for, and a Viterbi search finds the path that a character language model of the
corpus and the cost of each disguise make most likely.  Documents are then scored on restored words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, KeysView
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import stored, text_of

# Letters that a symbol or digit may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
# Marks put between letters to break a word up.
FILLERS = "._-*~'"
MARKS = ".,;:!?\"'()[]{}*#%&$|<>_-~ "

# What may disguise a word: a look-alike, a filler, or a letter written twice.
_HIDDEN = re.compile(r"([^\W\d_])\1|[" + re.escape("".join(LOOKALIKES) + FILLERS) + "]")
_LETTER = re.compile(r"[^\W\d_]")
# Longer runs say no more than these: two of a character, one filler.
_LONG_RUN, _FILLER_RUN = re.compile(r"(.)\1{2,}", re.S), re.compile("[" + re.escape(FILLERS) + "]{2,}")
# Marks that stand for no letter.
PLAIN_MARKS = "".join(m for m in MARKS if m not in LOOKALIKES)
# Three or more single characters between white space; marks may stand before the first and after the last.
_UNIT = "(?:[^\\W_]|[" + re.escape("".join(c for c in LOOKALIKES if not c.isdigit())) + "])"
_SPACED = re.compile(rf"(?<![^\W_]){_UNIT}(?:\s+{_UNIT}){{2,}}(?![^\W_])")

FRAME = "\x02"
# The spelling model knows the letters of Latin-1 and takes all others for one, so its 3-grams number 64 cubed at most.
OTHER = "\x03"
ALPHABET = [" ", FRAME, OTHER, *(c for c in map(chr, range(256)) if c.isalpha() and c == c.lower())]
# A word among letters written apart counts if the split it needs is about as likely as the best one.
SPLIT_MARGIN = 3.0
# Natural-log costs of the channel: a symbol for a letter, a filler, a letter repeated once more.
SWAP, DROP, REPEAT = 1.0, 0.5, 0.7


def signs(word: str) -> list[str]:
    """What may tell about a word: itself and, as inflected and compound forms abound, its beginnings."""
    return [word, *(word[:k] + "…" for k in (5, 6, 7) if len(word) > k)]


@dataclass
class SpellingModel:
    """Character 3-gram counts with add-one smoothing over the characters seen; letters beyond Latin-1 count as ``OTHER``."""

    counts: dict[str, int]
    # Words with a doubled letter that clean texts use as they stand.
    ordinary: frozenset[str] = frozenset()
    contexts: dict[str, int] = field(init=False)

    def __post_init__(self) -> None:
        self.contexts = {}
        for gram, n in self.counts.items():
            self.contexts[gram[:2]] = self.contexts.get(gram[:2], 0) + n
        self._letters = len({g[2] for g in self.counts}) + 1
        self._wanted, self._longest = None, 0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_wanted": None}  # a view of a dictionary can't be sent to workers

    def cost(self, before: str, letter: str) -> float:
        if not (before.isascii() and letter.isascii()):
            before, letter = ("".join(c if c < "\u0100" else OTHER for c in part) for part in (before, letter))
        return -math.log((self.counts.get(before + letter, 0) + 1) / (self.contexts.get(before, 0) + self._letters))

    def restore(self, word: str) -> str:
        """The most likely plain spelling of a word."""
        # A state is the last two letters; each keeps its cheapest cost and the text so far.
        # Texts are chains of letters, so that long words take no more time a letter than short ones.
        states: dict[str, tuple[float, tuple]] = {FRAME * 2: (0.0, ())}
        for i, character in enumerate(word):
            if character in LOOKALIKES:
                options = [(letter, SWAP) for letter in LOOKALIKES[character]]
            elif character in FILLERS:
                options = [("", DROP)]
            else:
                options = [(character, 0.0)]
                if i and word[i - 1] == character:
                    options.append(("", REPEAT))
            reached: dict[str, tuple[float, tuple]] = {}
            for last, (cost, text) in states.items():
                for letter, price in options:
                    total = cost + price + (self.cost(last, letter) if letter else 0.0)
                    state = last[1] + letter if letter else last
                    if state not in reached or total < reached[state][0]:
                        reached[state] = total, (text, letter) if letter else text
            states = reached
        chain = min(((cost + self.cost(last, FRAME), last, text) for last, (cost, text) in states.items()), key=lambda end: end[:2])[2]
        letters = []
        while chain:
            chain, letter = chain
            letters.append(letter)
        return "".join(reversed(letters))

    def find(self, text: str, wanted: KeysView[str], known: dict[str, tuple[str, ...]]) -> set[str]:
        """The ``wanted`` signs in a text, after restoring its words; ``known`` remembers each word's signs."""
        if wanted is not self._wanted:
            self._wanted, self._longest = wanted, max(map(len, wanted), default=0)
        text = text.lower()
        words = set(text.split())
        for w in [w for w in words if w not in known]:
            known[w] = tuple({s for plain in self.readings(w) for s in signs(plain) if s in wanted})
        found = {s for w in words for s in known[w]}
        if any(len(w) == 1 for w in words):
            for run in _SPACED.findall(text):
                found.update(self._spaced_out("".join(run.split()), wanted))
        return found

    def _split(self, letters: str) -> tuple[list[float], list[int]]:
        """For each place in letters without spaces: the least cost of whole words up to it, and where the last of them begins."""
        costs, starts = [0.0], [0]
        begun = longer = (math.inf, 0)  # cost and start of an open word, of one letter or of more
        for i, letter in enumerate(letters):
            last = letters[i - 1:i]
            longer = min((begun[0] + self.cost(FRAME + last, letter), begun[1]) if i else begun,
                         (longer[0] + self.cost(letters[i - 2:i], letter), longer[1]) if i > 1 else longer)
            begun = (costs[i] + self.cost(FRAME * 2, letter), i)
            cost, start = min((begun[0] + self.cost(FRAME + letter, FRAME), i), (longer[0] + self.cost(last + letter, FRAME), longer[1]) if i else (math.inf, 0))
            costs.append(cost)
            starts.append(start)
        return costs, starts

    def _spaced_out(self, letters: str, wanted: KeysView[str]) -> set[str]:
        """The ``wanted`` signs in letters written apart, where likely words begin and end."""
        if not _LETTER.search(letters):
            return set()
        found: set[str] = set()
        for plain in {letters, self.restore(letters)}:
            costs, starts = self._split(plain)
            end = len(plain)
            while end:
                found.update(s for s in signs(plain[starts[end]:end]) if s in wanted)
                end = starts[end]
            for start in range(len(plain)):
                for end in range(start + 3, min(len(plain), start + self._longest) + 1):
                    word = plain[start:end]
                    if word in wanted and word not in found:
                        own = sum(self.cost((FRAME * 2 + word)[k:k + 2], (word + FRAME)[k]) for k in range(len(word) + 1))
                        if costs[start] + own + self._split(plain[end:])[0][-1] <= costs[-1] + SPLIT_MARGIN:
                            found.add(word)
        return found

    def readings(self, word: str) -> set[str]:
        """The plain words that a written word may stand for: its own letters, and what a disguise may hide.

        Marks at the ends that look like letters are read both ways, as many as the longest wanted word has letters.
        """
        bare = word.strip(MARKS)
        found = {bare}
        if not _LETTER.search(bare) or bare in self.ordinary:
            return found
        outer = _LONG_RUN.sub(r"\1\1", _FILLER_RUN.sub(lambda run: run[0][0], word.strip(PLAIN_MARKS)))
        first, last = len(outer) - len(outer.lstrip(MARKS)), len(outer.rstrip(MARKS))
        for start in range(max(0, first - self._longest), first + 1):
            for end in range(last, min(len(outer), last + self._longest) + 1):
                if end - start >= 3 and _HIDDEN.search(outer, start, end):
                    found.add(self.restore(outer[start:end]))
        return found


@dataclass
class ToxicityModel:
    spelling: SpellingModel
    weights: dict[str, float]
    bias: float

    def score(self, texts: list[str], known: dict[str, tuple[str, ...]]) -> list[float]:
        """Probability that each text is toxic."""
        if len(known) > 600_000:
            known.clear()
        wanted = self.weights.keys()
        odds = (self.bias + sum(map(self.weights.__getitem__, self.spelling.find(t, wanted, known))) for t in texts)
        return [1 / (1 + math.exp(-max(-50.0, min(50.0, o)))) for o in odds]


def _count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter[str] = Counter()
        bad: Counter[str] = Counter()
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = {s for w in {w.strip(MARKS) for w in text.lower().split()} if w for s in signs(w)}
            seen.update(found)
            if toxic:
                bad.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array([bad[s] for s in seen], pa.int64()), pa.array(list(seen.values()), pa.int64())], ["sign", "bad", "seen"])


@cache
def _letter_codes() -> np.ndarray:
    """The place in ``ALPHABET`` of every code point's letter; 0 for all that is no letter."""
    known = {c: i for i, c in enumerate(ALPHABET)}
    return np.array([known.get(c, 2) if c.isalpha() else 0 for c in map(chr, range(0x110000))], np.uint8)


def count_spelling(texts: DataFrame) -> dict[str, int]:
    """3-grams of the letters of all words in all texts, each word framed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 18, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                x = _letter_codes()[np.frombuffer(f"  {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.int32)
                now, last, before = x[2:], x[1:-1], x[:-2]
                at = np.flatnonzero((now > 0) | (last > 0))
                now, last, before = now[at], last[at], before[at]
                before = np.where((last > 0) & (before > 0), before, 1)
                total += np.bincount(before << 12 | np.maximum(last, 1) << 6 | np.maximum(now, 1), minlength=1 << 18)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["gram", "n"])

    grams = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    return {ALPHABET[r["gram"] >> 12] + ALPHABET[r["gram"] >> 6 & 63] + ALPHABET[r["gram"] & 63]: r["n"] for r in grams}


def learn_toxicity(sample: DataFrame, spelling: SpellingModel) -> ToxicityModel:
    """Fit a model on whole labelled texts, which must be a sample of bounded size.

    ``sample`` has text and toxic (0 or 1).  Copies of a text count once, so that a much-copied
    document does not decide what is telling.  Signs are chosen one after another: each must
    explain toxic documents that signs chosen before do not fully explain.
    """
    rows = stored(sample.filter("text is not null").select("text", F.col("toxic").cast("int").alias("toxic")).distinct(), "toxicity-sample")
    counted = stored(rows.mapInArrow(_count_signs, "sign string, bad long, seen long").groupBy("sign").agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen")), "toxicity-signs")
    # Candidates are over four times as frequent among toxic documents as among clean ones, whatever share is toxic.
    n_toxic, n_all = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    lead = F.col("bad") * (n_all - n_toxic) - 4 * (F.col("seen") - F.col("bad")) * n_toxic
    # "looser" is no disguised "loser": at most as many words as the sample's clean texts share.
    plain = counted.filter((F.col("seen") - F.col("bad") >= 3) & (lead <= 0) & F.col("sign").rlike(r"^\p{L}*(\p{L})\1\p{L}*$"))
    spelling.ordinary = frozenset(r["sign"] for r in plain.select("sign").collect())
    top = [r["sign"] for r in counted.filter((F.col("bad") >= 3) & (lead > 0)).orderBy(F.desc(lead), "sign").collect()]
    place = {w: i for i, w in enumerate(top)}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        wanted = place.keys()
        for batch in batches:
            found = [[place[s] for s in spelling.find(t, wanted, known)] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    marked = rows.mapInArrow(hits, "toxic int, found array<int>").toPandas()
    y = marked["toxic"].to_numpy(dtype=np.float32)
    # Which text has which sign, as two lists of equal length.
    text_of_hit = np.repeat(np.arange(len(marked)), marked["found"].map(len).to_numpy(dtype=int))
    sign_of_hit = np.concatenate([np.zeros(0, int), *marked["found"]]).astype(int)
    chosen, open_ = [], y.copy()
    clean = 3 * np.bincount(sign_of_hit, (1 - y)[text_of_hit], len(top))
    while len(chosen) < len(top):
        gain = np.bincount(sign_of_hit, open_[text_of_hit], len(top)) - clean
        gain[chosen] = 0
        best = int(gain.argmax())
        if gain[best] < 3:
            break
        chosen.append(best)
        open_[text_of_hit[sign_of_hit == best]] *= 0.5
    x = np.zeros((len(marked), len(chosen)), np.float32)
    for i, sign in enumerate(chosen):
        x[text_of_hit[sign_of_hit == sign], i] = 1
    weights, bias = np.zeros(len(chosen)), -2.0
    # Toxic texts weigh no more than clean ones together, or a text without any sign would count as toxic where most labels are.
    weight = np.where(y == 1, min(1.0, (n_all - n_toxic) / max(1, n_toxic)), 1.0)
    for _ in range(1000):
        pull = weight * (y - 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))))
        weights += 2 * (x.T @ pull - 0.001 * weights) / (x.sum(0) + 1)
        bias += 2 * pull.sum() / (len(y) + 1)
    # A sign that no clean text has is enough by itself.
    weights = np.where(clean[chosen] == 0, np.maximum(weights, 1 - bias), weights)
    return ToxicityModel(spelling, {top[c]: float(w) for c, w in zip(chosen, weights)}, float(bias))


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text",
                   carry: tuple[str, ...] = (), max_labelled: int = 20_000) -> DataFrame:
    """Score every whole text, learning from the labels of rows where ``train`` (on the id) holds.

    At most about ``max_labelled`` labels are used, drawn by a hash of the id.

    ``labels`` has the id and ``toxic``.  Returns the id, score (0 to 1), predicted (1 from 0.5 on)
    and the columns named in ``carry``, one row per row of ``docs``.  Null texts count as empty; a
    text without any telling word gets the model's base score.
    """
    marked = labels.filter(train).filter("toxic is not null").select(F.col(id_column).alias("id"), "toxic")
    share = int(1e9 * min(1.0, max_labelled / max(1, marked.count())))
    sample = marked.filter(F.pmod(F.xxhash64("id"), F.lit(10**9)) < share)
    # Bounded by max_labelled, give or take the luck of the hash.
    spelling = SpellingModel(count_spelling(docs.select(text_of(text_column))))
    model = learn_toxicity(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "id"), spelling)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            scores = pa.array(model.score(batch.column(0).to_pylist(), known), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], [*names, "toxicity_score"])

    kept = [id_column, *(c for c in carry if c != id_column)]
    names = [f"carried_{c}" for c in kept]
    rows = docs.select(text_of(text_column).alias("text"), *(F.col(c).alias(n) for c, n in zip(kept, names)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]) + ", toxicity_score double"
    return rows.mapInArrow(score, schema).select(
        F.col(names[0]).alias(id_column), F.col("toxicity_score").alias("score"), (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"),
        *(F.col(n).alias(c) for c, n in zip(kept[1:], names[1:])))

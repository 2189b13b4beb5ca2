"""Fingerprints: k-mer numbers by hand, neighbours in id order, and what edits and moves do to the likeness."""

import hashlib
import random
from collections import Counter

import numpy as np

from vaultline.llm import order_minhash
from vaultline.llm.order_minhash import fingerprint, fingerprint_texts, likeness, numbered_kmers

SCHEMA = "doc_id long, text string, id string, part int, borrowed string"


def prose(seed, words=300):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(words))


def test_rows_equal_a_plain_loop(spark):
    texts = [prose(i, 5 + 40 * i) for i in range(12)] + [None, "", "ab", "日本語 😀 text", prose(3, 125), prose(5, 20_000)]
    rows = [(100 - 3 * i, t, "x", 7, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in fingerprint_texts(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    ordered = sorted((i, t or "") for i, t, *_ in rows)
    assert sorted(got) == [i for i, _ in ordered]
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        q = len(text) // 4
        edited = text[:len(text) - q] + after[:q]
        own, new, other = fingerprint(text), fingerprint(edited), fingerprint(after)
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == ("" if own is None else own.tobytes().hex()) and r.edited_fingerprint == ("" if new is None else new.tobytes().hex())
        assert (r.near_edited, r.near_next) == (likeness(own, new), likeness(own, other))


def test_kmers_are_numbered_by_occurrence():
    text = "abcabcabcabcabcabc and abcabcabc"
    plain, numbered = numbered_kmers(text)
    seen, places = Counter(), {}
    for i in range(len(text) - order_minhash.KMER + 1):
        kmer = text[i:i + order_minhash.KMER]
        places[kmer, seen[kmer]] = i
        seen[kmer] += 1
    assert len(set(plain.tolist())) == len(seen) and len(set(numbered.tolist())) == len(places)


def test_slices_do_not_change_a_fingerprint(monkeypatch):
    text = prose(1, 3000)
    whole = fingerprint(text)
    monkeypatch.setattr(order_minhash, "SLICE", 700)
    assert np.array_equal(whole, fingerprint(text))


def test_likeness_follows_edits_and_order():
    a, b = prose(1), prose(2)
    slightly = a[:900] + "XYZ" + a[903:]
    half = len(a) // 2
    moved = a[half:] + " " + a[:half]
    near, swapped, other = (likeness(fingerprint(a), fingerprint(t)) for t in (slightly, moved, b))
    assert near > 0.85 and other < 0.05
    # Nearly all k-mers are the same after the move, but half of the pairs change order.
    assert other < swapped < near - 0.2


def test_equal_ids_and_few_rows(spark):
    rows = [(1, "b b b b b", "", 0, ""), (1, "a a a a a", "", 0, ""), (None, "no place", "", 0, "")]
    got = fingerprint_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in got] == [1, 1] and all(r.near_next == 0 for r in got)
    single = fingerprint_texts(spark.createDataFrame(rows[:1], SCHEMA)).collect()
    assert len(single) == 1 and single[0].near_next == 1
    assert fingerprint_texts(spark.createDataFrame([], SCHEMA)).count() == 0

"""Corpus operators against brute force, exact round trips and held-out accuracy."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm import language, near_duplicate_join, ngram_model, packing, pieces, quality_rules, sentencepiece_codec, sharding, token_files, toxicity_model
from vaultline.llm.tables import fold

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").persist()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_equal_whole_texts(name, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(f"{FOLDER}/{name}")
    whole.encode_special_tokens = True
    odd = ["", "  a  b ", "a b \n c\n", "x \x1c y", "word's it'll Σας İI é ̈x", "<|endoftext|> hi", "a　b 12 345...", "\n\n a\n\n\nb", "(x) --x a_b!?"]
    every = odd + list(texts.values())[:200]
    found = pieces.file_encoder(f"{FOLDER}/{name}").encode(every)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [e.ids for e in whole.encode_batch(every, add_special_tokens=False)]


def test_sentencepiece_parity_and_decoding(texts):
    import sentencepiece

    path = f"{FOLDER}/piece_bpe_32k.model"
    other = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        codec = sentencepiece_codec.SentencePieceCodec(f.read(), check=True)
    every = ["", " lead", "a  b ", "日本語 😀", "tab\t\nline", *list(texts.values())[:200]]
    for text, ids in zip(every, codec.encode(every)):
        ids = np.frombuffer(ids, "<u4").tolist()
        assert ids == other.encode(text) and codec.decode(ids) == text
    assert not codec.differing


def test_parity_is_judged_on_whole_texts():
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        codec = sentencepiece_codec.SentencePieceCodec(f.read(), check=True)
    ids = [np.frombuffer(i, "<u4").tolist() for i in codec.encode(["two words", "two words"])]
    # The same words in another order are no longer the same text.
    assert codec.agrees(["two words", "words two"], ids) == [True, False]


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 31])
def test_bits_round_trip_with_random_access(bits):
    rng = np.random.default_rng(bits)
    parts = [rng.integers(0, 1 << bits, n).astype("<u4") for n in (0, 5, 9000, 1, 20_000)]
    shard = token_files.Shard(token_files.write_shard([3, 5, 7, 9, 11], [p.tobytes() for p in parts], bits))
    assert all((shard.document(i) == p).all() for i, p in enumerate(parts))


def test_packing_is_gapless_and_tight(texts):
    lengths = np.random.default_rng(0).integers(1, 1025, 3000)
    sequence, offset = packing.place_by_squares(lengths, 1024)
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert (offset[own] == np.cumsum(lengths[own]) - lengths[own]).all() and lengths[own].sum() <= 1024
    large = (lengths > 512).sum()
    assert sequence.max() + 1 <= 1.02 * max(large, lengths.sum() / 1024)


def test_sequences_hold_the_packed_ids(docs, texts):
    packed = packing.pack_documents(docs.limit(50), f"{FOLDER}/byte_bpe_50k.json", 1024, with_ids=True).persist()
    long = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        part = long[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
        assert part == bytes(r.ids) and zlib.crc32(part) == r.ids_crc32


def test_near_duplicates_equal_brute_force(spark):
    # Invented texts: variants of a few originals with words replaced.
    rng = random.Random(4)
    originals = [[f"w{rng.randrange(500)}" for _ in range(60)] for _ in range(4)]
    rows = []
    for i in range(80):
        words = list(originals[i % 4])
        for _ in range(rng.randrange(3)):
            words[rng.randrange(60)] = f"x{rng.randrange(99)}"
        rows.append((i, " ".join(words)))
    grams = {i: {tuple(t.split()[k:k + 5]) for k in range(56)} for i, t in rows}
    links = {i: {j for j in grams if j != i and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])} for i in grams}
    found = {r.doc_id: r for r in near_duplicate_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    assert all(found[i].class_id == found[j].class_id for i in links for j in links[i])


def test_language_held_out(docs):
    found = language.identify_languages(docs, fold("doc_id", 3) != 1).join(docs.select("doc_id", "lang"), "doc_id").filter(fold("doc_id", 3) == 1)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_verdicts_follow_labels(spark, data_dir, docs):
    judged = quality_rules.judge_quality(docs).join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").filter("not base_failed")
    right = {r.quality: r.right for r in judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert right[0] > 0.9 and right[1] > 0.98


def spelling_of(words):
    counts = {}
    for word in words * 20:
        framed = toxicity_model.FRAME * 2 + word + toxicity_model.FRAME
        for k in range(len(word) + 1):
            counts[framed[k:k + 3]] = counts.get(framed[k:k + 3], 0) + 1
    return toxicity_model.SpellingModel(counts)


def test_disguised_words_are_restored():
    # Counts of invented plain words; insults stand for themselves here.
    model = spelling_of(["loser", "idiot", "trash", "house", "stupid", "little", "letter"])
    assert [model.restore(w) for w in ("l0s3r", "1d1ot", "tr@sh", "s.t.u.p.i.d", "stuuupid", "little")] == ["loser", "idiot", "trash", "stupid", "stupid", "little"]


@pytest.mark.parametrize("written, plain", [
    ("$tupid", "stupid"), ("!diot", "idiot"), ("(lown", "clown"), ("($tupid)!", "stupid"), ("idiot!!!", "idiot"), ("stuupid", "stupid"),
    ("st" + "u" * 60 + "pid", "stupid"), ("s" + "." * 50 + "tupid", "stupid"), ("(clown)", "clown"), ("letter", None), ("looser", None)])
def test_disguises_at_the_ends_and_by_repetition(written, plain):
    # Insults in invented disguises.
    words = ["loser", "idiot", "clown", "stupid", "letter", "house"]
    model = spelling_of(words)
    model.ordinary = frozenset(["looser"])
    wanted = dict.fromkeys(["loser", "idiot", "clown", "stupid"], 1.0).keys()
    assert model.find(f"you {written} there", wanted, {}) == ({plain} if plain else set())


@pytest.mark.parametrize("text, found", [
    ("you are a l o s e r", {"loser"}), ("such an i d i o t.", {"idiot"}), ("s c u m, all of you", {"scum"}), ('"i   d  i o\tt"', {"idiot"}), ("y o u a r e a l 0 s e r !", {"loser"}),
    ("b o o b", {"boob"}), ("$ c u m", {"scum"}), ("a b c d", set()), ("i have a b or c", set()), ("| 1 | 2 | 3 |", set())])
def test_spaced_out_words_are_found(text, found):
    # Insults in invented sentences.
    words = ["loser", "idiot", "scum", "boob", "house"]
    assert spelling_of(words).find(text, dict.fromkeys(words, 1.0).keys(), {}) == found


def test_words_inside_other_words_are_not_found_in_spaced_letters():
    words = ["class", "grass", "house", "ass", "fool"]
    assert spelling_of(words).find("the c l a s s and g r a s s", dict.fromkeys(["ass", "fool"], 1.0).keys(), {}) == set()
    assert spelling_of(words).find("such an a s s", dict.fromkeys(["ass", "fool"], 1.0).keys(), {}) == {"ass"}


def test_spelling_is_counted_over_all_texts(spark):
    texts = ["Ab, ab1a", None, "łé 日", "x" * 70_000 + " b"]
    counted = toxicity_model.count_spelling(spark.createDataFrame([(t or "",) for t in texts], "text string").repartition(3))
    frame, other = toxicity_model.FRAME, toxicity_model.OTHER
    wanted = {}
    for word in ["ab", "ab", "a", other + "é", other, "x" * 70_000, "b"]:
        framed = frame * 2 + word + frame
        for k in range(len(word) + 1):
            wanted[framed[k:k + 3]] = wanted.get(framed[k:k + 3], 0) + 1
    assert counted == wanted


@pytest.mark.parametrize("toxic_of_ten", [1, 4, 5, 8])
def test_toxic_texts_are_found_at_any_share_of_toxic_labels(spark, toxic_of_ten):
    # Invented texts: random words, and one of three insults in toxic ones.
    rng = random.Random(toxic_of_ten)
    rows = []
    for i in range(600):
        toxic = int(i % 10 < toxic_of_ten)
        words = [f"w{rng.randrange(300)}x" for _ in range(30)] + ["idiot", "moron", "clown"][i % 3:i % 3 + 1] * toxic
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity_model.score_toxicity(table, table.select("doc_id", "toxic"), F.col("doc_id") < 400, carry=("toxic",)).collect()
    assert all(r.predicted == r.toxic for r in found)


def test_copies_of_one_toxic_text_do_not_decide_what_is_telling(spark):
    # Invented texts: one toxic text makes up half of the rows and shares its plain words with clean ones.
    rng = random.Random(1)
    rows = [(i, " ".join(f"w{rng.randrange(300)}x" for _ in range(30)) + " idiot" * (i % 10 == 0), int(i % 10 == 0)) for i in range(300)]
    rows += [(i, " ".join(f"w{k}x" for k in range(30)) + " idiot", 1) for i in range(300, 600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity_model.score_toxicity(table, table.select("doc_id", "toxic"), F.lit(True), carry=("toxic",)).collect()
    assert all(r.predicted == r.toxic for r in found)


def test_shards_fit_and_are_complete(docs):
    shards = sharding.assign_shards(docs, 100_000).groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.max("shard_bytes").alias("stated"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in shards) == docs.count() and all(r.bytes == r.stated <= 100_000 for r in shards)
    names = sorted(r.shard for r in shards)
    assert not any(b.startswith(a) for a, b in itertools.pairwise(names))


def test_trie_finds_every_pair():
    rng = np.random.default_rng(2)
    contexts, successors = rng.integers(0, 50, 5000).astype(np.uint64) << np.uint64(50), rng.integers(0, 300, 5000).astype(np.uint32)
    trie = ngram_model.Trie(ngram_model.build_trie(contexts, successors, np.ones(5000))[0])
    asked = np.array([7, 49, 60], np.uint64) << np.uint64(50)
    seen, _, codes = trie.find(asked, np.array([300, 300, 300]), np.tile(np.arange(300, dtype=np.uint32), 3))
    assert seen.tolist() == [(contexts == c).sum() for c in asked]
    there = [bool(((contexts == c) & (successors == s)).any()) for c in asked for s in range(300)]
    assert (codes > 0).tolist() == there


def test_language_model_scores_do_not_depend_on_the_partition_count(spark, docs):
    some = docs.filter("doc_id < 200")
    wanted, scores = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        scores.append({r.doc_id: (r.score, r.base_score, r.n_known) for r in ngram_model.score_texts(some, fold("doc_id", 5) != 1).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", wanted)
    assert scores[0] == scores[1] and len(scores[0]) > 100

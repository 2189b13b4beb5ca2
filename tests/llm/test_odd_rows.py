"""Every corpus operator on nulls, empty and long texts, repeated rows, clashing columns and no rows at all."""

import os

import pytest
from pyspark.sql import functions as F

from vaultline.llm import exact_dedup, language, near_duplicate_join, ngram_model, packing, quality_rules, sentencepiece_codec, sharding, token_files, toxicity_model

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, id long, words string, hash string, shard string, score double, kept string, block string"
LONG = " ".join(f"word{i % 977} and {i}" for i in range(30_000))
ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "one  two"), (6, LONG), (7, LONG), (8, "é ß 日本 😀"), (9, "one two"), (10, None)]

OPERATORS = {
    "exact": lambda d: exact_dedup.exact_duplicates(d),
    "language": lambda d: language.identify_languages(d, F.lit(True)),
    "near": lambda d: near_duplicate_join.near_duplicates(d),
    "model": lambda d: ngram_model.score_texts(d, F.lit(True)),
    "quality": lambda d: quality_rules.judge_quality(d),
    "sentencepiece": lambda d: sentencepiece_codec.encode_texts(d, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    "shards": lambda d: sharding.assign_shards(d, 1000),
    "toxicity": lambda d: toxicity_model.score_toxicity(d, d.select("doc_id", F.lit(0).alias("toxic")), F.lit(True)),
}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "en", 5, "w", "h", "s", 0.5, "k", None) for i, t in ROWS], SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(odd, name):
    found = [r.doc_id for r in OPERATORS[name](odd).select("doc_id").collect()]
    assert sorted(found) == [i for i, _ in ROWS]


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(odd, name):
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_packing_and_files_take_odd_rows(spark, odd, tmp_path):
    packed = packing.pack_documents(odd, VOCABULARY, 64)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {i for i, _ in ROWS}
    assert packing.pack_documents(odd.limit(0), VOCABULARY).count() == 0
    token_files.write_token_files(odd, str(tmp_path / "files"), VOCABULARY)
    listed = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r.doc_id for r in listed] == [i for i, _ in ROWS] and listed[0].n_tokens == 1
    token_files.write_token_files(odd.limit(0), str(tmp_path / "none"), VOCABULARY)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_repeated_rows_keep_one(odd):
    rows = exact_dedup.exact_duplicates(odd.union(odd)).filter("text_sha256 = sha2('one two', 256)").collect()
    assert {(r.keep_id, r.group_size) for r in rows} == {(4, 6)} and sum(r.kept for r in rows) == 1


def test_shards_of_several_depths_keep_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "x" * (4000 if i % 7 == 0 else 40), i, i, i, "old") for i in range(300)],
                                 "doc_id long, text string, hash long, prefix long, found long, shard string")
    rows = sharding.assign_shards(docs, 6000).collect()
    assert len({len(r.shard) for r in rows}) > 1 and all(r.hash == r.prefix == r.found == r.doc_id and r.shard != "old" for r in rows)
    assert len(rows) == 300 and all(r.shard_bytes <= 6000 for r in rows)


def test_signs_that_only_look_like_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "some plain words", "en"), (2, "½ ² Ⅷ ①", "en"), (3, "é", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(docs, F.lit(True)).collect()} == {1: "en", 2: "und", 3: "en"}


def test_each_shard_is_one_file(spark, odd, tmp_path):
    sharding.write_shards(odd, str(tmp_path / "shards"), 1000)
    folders = [f for f in os.listdir(tmp_path / "shards") if f.startswith("shard=")]
    assert len(folders) > 1 and all(len([f for f in os.listdir(tmp_path / "shards" / d) if f.endswith(".parquet")]) == 1 for d in folders)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == odd.count()

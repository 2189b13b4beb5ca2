"""The corpus operators applied to a folder's ``documents`` table, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaultline.llm import (
    exact_dedup,
    language,
    near_duplicate_join,
    ngram_model,
    order_minhash,
    packing,
    phrases,
    quality_rules,
    sentencepiece_codec,
    sharding,
    token_files,
    toxicity_model,
    whitening,
)
from vaultline.llm.tables import fold, new_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the SentencePiece vocabulary, decode it again and compare both libraries."""
    return sentencepiece_codec.encode_texts(_documents(spark, folder), _tokenizer("piece_bpe_32k.model"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Mark documents whose text another document repeats exactly, white space aside."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), 1024)


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as bit-packed files and list what the files hold."""
    docs = _documents(spark, folder)
    path = new_folder(docs, "token-files")
    token_files.write_token_files(docs, path, _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning."""
    docs = _documents(spark, folder)
    held_out = fold("doc_id", 3) == 1
    return language.identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document's quality from the votes of simple rules."""
    judged = quality_rules.judge_quality(_documents(spark, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is held out from learning."""
    held_out = fold("doc_id", 5) == 0
    scored = toxicity_model.score_toxicity(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards of at most 32 MB of text and list where each document went."""
    docs = _documents(spark, folder)
    path = new_folder(docs, "shards")
    sharding.write_shards(docs, path, 32 << 20)
    return spark.read.parquet(path).select("doc_id", "shard", "shard_bytes", "oversized")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 percent of their five-word sequences."""
    return near_duplicate_join.near_duplicates(_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a word n-gram model; a fifth of the documents is held out from training."""
    docs = _documents(spark, folder)
    held_out = fold("doc_id", 5) == 1
    return ngram_model.score_texts(docs, ~held_out).withColumn("held_out", fold("doc_id", 5) == 1)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings on their 32 main components."""
    return whitening.whiten_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited form of itself and with the next document."""
    return order_minhash.fingerprint_texts(_documents(spark, folder))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to five words in each language of the documents."""
    return phrases.mine_phrases(_documents(spark, folder))

"""Language identification with error-correcting output codes.

Every language has a codeword.  Linear classifiers over hashed byte 3-grams each predict one bit,
and a text gets the language whose codeword fits the predictions with the smallest weighted loss,
so a few wrong bits do no harm.  A close second marks the answer as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import text_of

BUCKET_BITS = 13
UNKNOWN = "und"


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all 3-grams of the lower-cased texts' bytes, and where each text begins.

    Each text is framed by spaces, so even an empty one has 3-grams of its own.
    """
    framed = [b"  " + t.lower().encode(errors="replace") + b"  " for t in texts]
    data = np.frombuffer(b"".join(framed), np.uint8).astype(np.uint32)
    grams = np.zeros(len(data), np.uint32)
    grams[:-2] = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    starts = np.concatenate([[0], np.cumsum([len(f) for f in framed])[:-1]]).astype(np.int64)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), starts


def codewords(classes: int, seed: int = 5) -> np.ndarray:
    """A matrix of +1 and -1, a row per class: of many random ones that with the greatest least distance."""
    if classes == 1:
        return np.ones((1, 1), int)
    width = min(2 ** (classes - 1) - 1, 7 + 4 * classes.bit_length())
    if width == 2 ** (classes - 1) - 1:  # few classes: every way to divide them
        return np.array([[1 if c == 0 or not (k >> (c - 1)) & 1 else -1 for k in range(1, width + 1)] for c in range(classes)])
    rng = np.random.default_rng(seed)
    best, distance = None, -1
    for _ in range(300):
        code = rng.choice([-1, 1], (classes, width))
        apart = (width - code @ code.T) // 2 + width * np.eye(classes, dtype=int)
        if apart.min() > distance and (abs(code.sum(0)) < classes).all():
            best, distance = code, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # a row per bucket, a column per bit
    bias: np.ndarray
    trust: np.ndarray  # per bit, from its errors in training

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and the lead over the second choice, per text."""
        buckets, starts = gram_buckets(texts)
        sums = np.add.reduceat(self.weights[buckets], starts, axis=0)
        bits = sums / np.diff(np.append(starts, len(buckets)))[:, None] + self.bias
        loss = (np.logaddexp(0, -bits[:, None, :] * self.code[None]) * self.trust).sum(2)
        fit = np.exp(loss.min(1, keepdims=True) - loss)
        fit /= fit.sum(1, keepdims=True)
        ranked = np.sort(fit, axis=1)
        lead = ranked[:, -1] - ranked[:, -2] if len(self.languages) > 1 else ranked[:, -1]
        return [self.languages[k] for k in fit.argmax(1)], ranked[:, -1], lead


def learn_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """Fit a model on at most about ``per_language`` whole texts of each language.

    ``labelled`` has id, text and lang; the sample is drawn by a hash of the id.  None if no row
    has both a text and a language.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    languages = sorted(counts)
    rate = F.create_map(*(x for k in languages for x in (F.lit(k), F.lit(int(1e9 * min(1.0, per_language / counts[k]))))))
    sample = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(10**9)) < rate[F.col("lang")])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                counted = np.bincount(gram_buckets([text])[0], minlength=1 << BUCKET_BITS)
                rows.append((counted / counted.sum()).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["shares", "lang"])

    rows = sample.select("text", "lang").mapInArrow(frequencies, "shares binary, lang string").toPandas()
    x = np.frombuffer(b"".join(bytes(s) for s in rows["shares"]), np.float16).reshape(len(rows), -1).astype(np.float32)
    centre, scale = x.mean(0), x.std(0) + 1e-4
    x = (x - centre) / scale / np.sqrt(x.shape[1])
    code = codewords(len(languages))
    y = code[rows["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy()]
    weights, bias = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    for _ in range(200):  # logistic regression by gradient steps, all bits at once
        pull = y / (1 + np.exp(np.clip(y * (x @ weights + bias), -30, 30))) / len(x)
        weights += 2.0 * (x.T @ pull) - 1e-4 * weights
        bias += 2.0 * pull.sum(0)
    wrong = (y * (x @ weights + bias) <= 0).mean(0)
    folded = (weights / scale[:, None] / np.sqrt(x.shape[1])).astype(np.float32)
    return LanguageModel(languages, code, folded, bias - centre @ folded, 1 - np.minimum(wrong, 0.49) * 2)


def identify_languages(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang", per_language: int = 500) -> DataFrame:
    """Predict the language of every whole text, learning from the labelled rows where ``train`` holds.

    Columns: the id, lang_pred, score (0 to 1) and ambiguous (the second choice is close).
    A null text or one without any letter gets ``und`` with score 0, and so does every text when
    there is nothing to learn from.  Rows are kept one to one.
    """
    model = learn_languages(docs.filter(train).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")), per_language)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = part.column(1).to_pylist()
                known = np.array([model is not None and any(map(str.isalpha, t)) for t in texts])
                names, scores, lead = model.classify(texts) if model else ([UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n if k else UNKNOWN for n, k in zip(names, known)]), pa.array(np.where(known, scores, 0.0).astype(float)), pa.array(~known | (lead < 0.2))],
                    ["id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(classify, f"id {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_column)

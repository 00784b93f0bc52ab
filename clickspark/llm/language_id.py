"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams of one to three
characters that both contain, divided by the geometric mean of their own
numbers (a blended spectrum of presence features).  Kernel ridge regression
would need the kernel of every text with every training text; the Nyström
method replaces the training texts by a few landmarks, so a text is scored by
two matrix products: its presence row with those of the landmarks, and the
kernel values with one weight column per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.llm.words import mix, text_blocks

#: N-grams are hashed into this many presence features.
CELLS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, and where each text begins."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    joined = "".join(texts.to_pylist())
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), np.concatenate([[0], np.cumsum(lengths)])


def presence(texts: pa.Array) -> np.ndarray:
    """One row of 0/1 features per text: the hashed n-grams that occur in it."""
    characters, bounds = _characters(texts)
    rows = np.zeros((len(texts), CELLS), np.uint8)
    flat = rows.reshape(-1)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * CELLS, np.diff(bounds))
    small = (characters * np.uint32(2654435761)) ^ (characters >> np.uint32(7))
    for order in ORDERS:
        if len(characters) < order:
            break
        key = np.full(len(characters) - order + 1, order, np.uint32)
        for k in range(order):
            key = key * np.uint32(0x01000193) ^ small[k:len(characters) - order + 1 + k]
        key ^= key >> np.uint32(15)
        # An n-gram that would run into the next text is not one.
        inside = row[:len(key)] == row[order - 1:]
        flat[(row[:len(key)] + (key & np.uint32(CELLS - 1)))[inside]] = 1
    return rows


def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Normalised number of shared features of every row with every landmark."""
    rows = rows.astype(np.float32)
    shared = rows @ landmarks.T
    norms = np.sqrt(np.maximum(rows.sum(axis=1), 1)[:, None] * np.maximum(landmarks.sum(axis=1), 1)[None, :])
    return shared / norms


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 for text without a letter."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        outputs = kernel(presence(texts), self.landmarks) @ self.weights
        best = outputs.argmax(axis=1)
        names = [self.languages[k] if letter else UNKNOWN for k, letter in zip(best, letters)]
        return names, np.where(letters, np.clip(outputs.max(axis=1), 0, 1), 0).astype(float)


def _smallest_hashes(texts: DataFrame, size: int) -> dict[tuple[str, int], int]:
    """How many rows to take of each text hash, for the ``size`` rows of every language with the smallest hashes.

    Only hashes below a bound are looked at, about ``4 * size`` a language.  The bound is
    raised while it leaves out rows that are needed, as after very many copies.
    """
    found: dict[tuple[str, int], int] = {}
    # One row per language.
    bounds = {r["lang"]: min(2.0**64, 2.0**64 * 4 * size / r["count"]) for r in texts.groupBy("lang").count().collect()}
    while bounds:
        below = reduce(or_, [(F.col("lang") == lang) & (F.col("hash") < min(2**63 - 1, int(-2**63 + bound)))
                             for lang, bound in bounds.items()])
        counts: dict[str, list[tuple[int, int]]] = {lang: [] for lang in bounds}
        for r in texts.where(below & F.col("text").rlike(r"\p{L}")).groupBy("lang", "hash").count().collect():
            counts[r["lang"]].append((r["hash"], r["count"]))
        for lang, hashes in counts.items():
            if sum(n for _, n in hashes) < size and bounds[lang] < 2.0**64:
                bounds[lang] = min(2.0**64, 8 * bounds[lang])
                continue
            del bounds[lang]
            left = size
            for value, n in sorted(hashes):
                if left > 0:
                    found[lang, value] = min(n, left)
                    left -= n
    return found


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 400,
        landmarks_per_language: int = 16, ridge: float = 0.1) -> LanguageModel:
    """Learn the languages of labelled texts.

    Fits on at most ``rows_per_language`` texts of each language, those with the
    smallest hashes, of which ``landmarks_per_language`` become landmarks.
    Rows without text or label are left out.  Texts stay in the tasks that read
    them; only their features come to the driver, 4 kB a text.
    """
    texts = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
             .where("lang is not null and text is not null").withColumn("hash", F.xxhash64("text")))
    sample = _smallest_hashes(texts, rows_per_language)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in text_blocks(batches):
            new = []
            for k, key in enumerate(zip(batch.column("lang").to_pylist(), batch.column("hash").to_pylist())):
                if key in sample and key not in sent:
                    sent.add(key)
                    new.append(k)
            if new:
                chosen = batch.take(pa.array(new))
                packed = np.packbits(presence(chosen.column("text")), axis=1)
                yield pa.RecordBatch.from_arrays([chosen.column("lang"), chosen.column("hash"),
                                                  pa.array([r.tobytes() for r in packed], pa.binary())],
                                                 ["lang", "hash", "features"])

    chosen = texts.where(F.col("hash").isin([value for _, value in sample])) if sample else texts.limit(0)
    distinct = chosen.mapInArrow(features, "lang string, hash long, features binary").dropDuplicates(["lang", "hash"])
    rows = []
    for r in sorted(distinct.collect(), key=lambda r: (r["lang"], r["hash"])):
        first = rows[-1]["rank"] + 1 if rows and rows[-1]["lang"] == r["lang"] else 1
        rows += [{"lang": r["lang"], "rank": first + k, "features": r["features"]} for k in range(sample[r["lang"], r["hash"]])]
    if not rows:
        return LanguageModel([UNKNOWN], np.zeros((1, CELLS), np.float32), np.zeros((1, 1), np.float32))
    x = np.unpackbits(np.frombuffer(b"".join(r["features"] for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    languages = sorted({r["lang"] for r in rows})
    landmarks = x[[r["rank"] <= landmarks_per_language for r in rows]].astype(np.float32)
    # Nyström features: kernel values with the landmarks, whitened by the landmarks' own kernel.
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    z = kernel(x, landmarks) @ whiten
    one_versus_rest = np.array([[r["lang"] == name for name in languages] for r in rows], float)
    coefficients = np.linalg.solve(z.T @ z + ridge * np.eye(z.shape[1]), z.T @ one_versus_rest)
    return LanguageModel(languages, landmarks, (whiten @ coefficients).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the whole text.

    Null, empty and letterless texts get ``und`` with score 0.  Ties go to the
    language that comes first in the alphabet.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*[f"`{c}`" for c in names])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_col, 1 << 20):
            found = [shared.value.predict(batch.column(text_col).slice(k, 256)) for k in range(0, batch.num_rows, 256)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([n for f in found for n in f[0]], pa.string()),
                 pa.array(np.concatenate([f[1] for f in found]))], [*names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(score, schema)

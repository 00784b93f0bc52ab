"""Toxicity categories predicted by a classifier chain.

Categories are predicted one after another by linear models over the words of a
text; each model also sees the probabilities of the categories before it.  For
training, those probabilities come from models that have not seen the text
(out-of-fold), as they will be when new texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.llm.words import TextBlock, mix, run_hashes, text_blocks

#: Words are hashed into this many features.
CELLS = 1 << 18

#: Lengths of the beginnings of words, in bytes.
STEM_BYTES = (6, 7)

#: Standard deviations from chance beyond which a word is used.
LEAST_DEVIATIONS = 4


def _word_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of all texts, and where each text's begin.

    A feature is a word or the beginning of one, which stands for its stem in
    languages with many endings; what occurs three times or more is another one.
    """
    block = TextBlock(texts, lower=True)
    row = block.text_of_word() * CELLS
    found = [np.empty(0, np.int64)]
    for k, length in enumerate((None, *STEM_BYTES)):
        ends = block.ends if length is None else np.minimum(block.ends, block.starts + length)
        hashes = run_hashes(block.data, block.starts, ends) + np.uint64(k)
        keys, counts = np.unique(row + (mix(hashes) >> np.uint64(46)).astype(np.int64), return_counts=True)
        often = keys[counts >= 3]
        found += [keys, often - often % CELLS + (often * 31 + 7) % CELLS]
    keys = np.unique(np.concatenate(found))
    return keys % CELLS, np.searchsorted(keys, np.arange(block.n_texts + 1) * CELLS)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[bounds])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    """Logistic regression on word presence and earlier probabilities."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, cells: np.ndarray, bounds: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(_sums(self.words[cells], bounds) + earlier @ self.earlier + self.bias)


def _telling_words(cells: np.ndarray, row: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Words that occur with the category far more or less often than chance explains."""
    texts, share = np.bincount(cells, minlength=CELLS), label.mean()
    surplus = np.bincount(cells, label[row], CELLS) - texts * share
    return np.abs(surplus) > LEAST_DEVIATIONS * np.sqrt(np.maximum(texts, 1) * share * (1 - share) + 1)


def _fit_linear(cells, bounds, earlier, label, steps: int = 200, rate: float = 0.3, penalty: float = 1e-4) -> LinearModel:
    """Full-batch gradient steps, scaled per feature so that rare words learn as fast as common ones.

    Only words that tell the category get a weight; with all of them the model
    would learn the training texts by heart.
    """
    row = np.repeat(np.arange(len(label)), np.diff(bounds))
    positives = min(max(label.mean(), 1e-3), 1 - 1e-3)
    model = LinearModel(np.zeros(CELLS), np.zeros(earlier.shape[1]), float(np.log(positives / (1 - positives))))
    kept = _telling_words(cells, row, label)[cells]
    cells, row = cells[kept], row[kept]
    bounds = np.searchsorted(row, np.arange(len(label) + 1))
    seen_words, seen_earlier, seen_bias = np.full(CELLS, 1e-8), np.full(earlier.shape[1], 1e-8), 1e-8
    for _ in range(steps):
        error = model.predict(cells, bounds, earlier) - label
        gradient = np.bincount(cells, error[row], CELLS) / len(label) + penalty * model.words
        seen_words += gradient ** 2
        model.words -= rate * gradient / np.sqrt(seen_words)
        gradient = earlier.T @ error / len(label)
        seen_earlier += gradient ** 2
        model.earlier -= rate * gradient / np.sqrt(seen_earlier)
        seen_bias += error.mean() ** 2
        model.bias -= rate * error.mean() / np.sqrt(seen_bias)
    return model


@dataclass
class ToxicityChain:
    categories: list[str]
    models: list[LinearModel]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probability of each category (columns) for each text (rows)."""
        cells, bounds = _word_cells(texts)
        found = np.zeros((len(texts), 0))
        for model in self.models:
            found = np.column_stack([found, model.predict(cells, bounds, found)])
        return found


def fit_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, str], id_col: str = "doc_id",
              text_col: str = "text", max_rows: int = 6_000, folds: int = 3) -> ToxicityChain:
    """Train one model per category, in the order of ``categories``.

    ``categories`` maps a name to a SQL condition on ``labels``.  Trains on at most
    ``max_rows`` labelled documents, chosen by a hash of the id; conditions that
    are null count as false.  Only word features come to the driver.
    """
    chosen = (labels.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
              .select(F.col(id_col).alias("id"), *[F.coalesce(F.expr(c), F.lit(False)).cast("int").alias(f"is_{k}")
                                                   for k, c in enumerate(categories.values())]))
    targets = [f"is_{k}" for k in range(len(categories))]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            cells, bounds = _word_cells(batch.column("text"))
            packed = [cells[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary()),
                                              *[batch.column(t) for t in targets]], ["id", "cells", *targets])

    # At most ``max_rows`` rows, so every task can hold them.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .mapInArrow(features, "id long, cells binary, " + ", ".join(f"{t} int" for t in targets)).collect())
    if not rows:
        return ToxicityChain(list(categories), [LinearModel(np.zeros(CELLS), np.zeros(k), -30.0)
                                                for k in range(len(categories))])
    rows.sort(key=lambda r: (r["id"], r["cells"]))
    parts = [np.frombuffer(r["cells"], np.int32) for r in rows]
    fold = np.array([r["id"] for r in rows]) % folds
    earlier, models = np.zeros((len(rows), 0)), []

    def subset(keep: np.ndarray):
        chosen_parts = [parts[k] for k in np.flatnonzero(keep)]
        return np.concatenate([np.empty(0, np.int32), *chosen_parts]), np.cumsum([0, *map(len, chosen_parts)])

    for k, target in enumerate(targets):
        label = np.array([r[target] for r in rows], float)
        models.append(_fit_linear(*subset(np.ones(len(rows), bool)), earlier, label))
        if k + 1 < len(targets):
            unseen = np.zeros(len(rows))
            for f in range(folds):
                held = fold == f
                if held.any() and not held.all():
                    unseen[held] = _fit_linear(*subset(~held), earlier[~held], label[~held]).predict(*subset(held), earlier[held])
            earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(list(categories), models)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> DataFrame:
    """Add ``p_<category>`` for every category, from the whole text.

    Columns of these names are replaced.  Null, empty and blank texts have no word
    that speaks for a category, so they get its base rate at most.
    """
    added = [f"p_{c}" for c in chain.categories]
    names = [c for c in docs.columns if c not in added]
    docs = docs.select(*[F.col(f"`{c}`") for c in names])
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_col):
            found = shared.value.predict(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c) for c in found.T]], [*names, *added])

    schema = T.StructType([*docs.schema.fields, *[T.StructField(a, T.DoubleType()) for a in added]])
    return docs.mapInArrow(score, schema)

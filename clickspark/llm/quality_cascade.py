"""Quality rules applied as a short-circuit cascade.

Each rule looks at a document and may reject it; a rejected document is not shown
to later rules.  The verdict does not depend on the order, but the work does: the
rules are tried on a sample, and those that reject most per second go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.llm.tables import other_columns
from clickspark.llm.words import TextBlock, run_hashes, text_blocks, window_hashes

SYMBOLS = b"#*$%&|<>"
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Measures:
    """Measures of some texts, each computed when a rule first asks for it."""

    def __init__(self, texts: pa.Array, known: dict[str, np.ndarray] | None = None):
        self._texts, self._known, self._words = texts, known or {}, None

    def __len__(self) -> int:
        return len(self._texts)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = np.asarray(getattr(self, f"_{name}")(), np.int64)
        return self._known[name]

    def only(self, keep: np.ndarray) -> "Measures":
        """The texts to keep, with what is known of them."""
        return Measures(self._texts.filter(pa.array(keep)), {k: v[keep] for k, v in self._known.items()})

    @property
    def _block(self) -> TextBlock:
        if self._words is None:
            self._words = TextBlock(self._texts)
        return self._words

    def _per_text(self, marks: np.ndarray) -> np.ndarray:
        """Marked bytes in each text."""
        sums = np.concatenate([[0], np.cumsum(marks)])
        return np.diff(sums[self._block.bounds])

    def _n_words(self):
        return self._block.n_words

    def _word_chars(self):
        """Characters in words: bytes that start a character and do not separate words."""
        data = self._block.data
        separators = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        return self._per_text(((data & 0xC0) != 0x80) & ~separators)

    def _n_symbols(self):
        return self._per_text(np.isin(self._block.data, np.frombuffer(SYMBOLS, np.uint8)))

    def _n_dup_lines(self):
        """Lines with a word that equal an earlier line of the same text."""
        block = self._block
        breaks = np.flatnonzero(block.data == 0x0A)
        starts = np.union1d(block.bounds[:-1], breaks + 1)
        starts = starts[starts < len(block.data)]
        # A line ends at its line feed, or where its text does.
        next_break = np.concatenate([breaks, [len(block.data)]])[np.searchsorted(breaks, starts)]
        text = np.searchsorted(block.bounds, starts, "right") - 1
        ends = np.minimum(next_break, block.bounds[text + 1])
        has_word = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
        text = text[has_word]
        return _repeats(text, run_hashes(block.data, starts[has_word], ends[has_word]), block.n_texts)

    def _n_repeat_words(self):
        """Words in three-word windows that occur twice or more in their text."""
        block = self._block
        starts = block.window_starts(3)
        text, hashes = block.text_of_word()[starts], window_hashes(block.word_hashes(), 3)[starts]
        order = np.lexsort([hashes, text])
        same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
        twice = np.zeros(len(starts), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        inside = np.zeros(len(block.starts), dtype=bool)
        for k in range(3):
            inside[starts[twice] + k] = True
        return np.bincount(block.text_of_word()[inside], minlength=block.n_texts)


def _repeats(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, how many hashes equal an earlier one."""
    order = np.lexsort([hashes, text])
    text, hashes = text[order], hashes[order]
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    return np.bincount(text[1:][again], minlength=n_texts)


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets the :class:`Measures` of some texts and returns a boolean for each."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


def too_short(m: Measures) -> np.ndarray:
    return m["n_words"] < 50


def too_repetitive(m: Measures) -> np.ndarray:
    return 100 * m["n_repeat_words"] > 50 * m["n_words"]


def symbol_noise(m: Measures) -> np.ndarray:
    """More than one symbol character for every five words."""
    return 5 * m["n_symbols"] > m["n_words"]


def repeated_lines(m: Measures) -> np.ndarray:
    """As many repeated lines as every tenth word: mostly menus and lists."""
    return (m["n_dup_lines"] > 3) & (10 * m["n_dup_lines"] > m["n_words"])


def odd_word_length(m: Measures) -> np.ndarray:
    """Words of under 2 or over 20 characters on average: codes, tables, missing spaces."""
    return (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])


BASE_RULES = (Rule("too_short", too_short), Rule("too_repetitive", too_repetitive))
RULES = (*BASE_RULES, Rule("symbol_noise", symbol_noise), Rule("repeated_lines", repeated_lines),
         Rule("odd_word_length", odd_word_length))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text",
                sample_rows: int = 500) -> list[Rule]:
    """Sort the rules by documents rejected per second, measured in a task on up to ``sample_rows`` rows.

    Each rule is timed alone, with all measures it needs.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, seconds = np.zeros(len(rules), np.int64), np.zeros(len(rules))
        for batch in text_blocks(batches, "text"):
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[k] += int(rule.rejects(Measures(batch.column("text"))).sum())
                seconds[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), pa.array(rejected / (seconds + 1e-9))], ["rule", "worth"])

    sample = docs.select(F.col(text_col).alias("text")).limit(sample_rows)
    worth = np.zeros(len(rules))
    for row in sample.mapInArrow(measure, "rule long, worth double").groupBy("rule").agg(F.max("worth").alias("worth")).collect():
        worth[row["rule"]] = row["worth"]
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-worth[k], rules[k].name))]


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                metrics: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rejected_by`` (the first rule that rejects the row, null if none) and ``kept``.

    ``metrics`` names measures to return as columns for every row, rejected or
    not.  Existing columns of these names are replaced.  Null and empty texts have
    no words.  ``kept`` is the same for any order of the rules; ``rejected_by``
    can differ between runs where several rules reject.
    """
    ordered = order_rules(docs, rules, text_col)
    added = [*metrics, "rejected_by", "kept"]
    docs = docs.select(*other_columns(docs, added))
    names = docs.columns

    def cascade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_col):
            shown, left = Measures(batch.column(text_col)), np.arange(batch.num_rows)
            columns = [pa.array(shown[m], pa.int64()) for m in metrics]
            verdict = np.full(batch.num_rows, None, object)
            for rule in ordered:
                rejected = rule.rejects(shown)
                if rejected.any():
                    verdict[left[rejected]] = rule.name
                    left, shown = left[~rejected], shown.only(~rejected)
                if not len(left):
                    break
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns, pa.array(verdict, pa.string()), pa.array([v is None for v in verdict])],
                [*names, *added])

    schema = T.StructType([*docs.schema.fields, *[T.StructField(m, T.LongType()) for m in metrics],
                           T.StructField("rejected_by", T.StringType()), T.StructField("kept", T.BooleanType())])
    return docs.mapInArrow(cascade, schema)


"""Quality rules for documents, and a line labeller that tells content from boilerplate.

The labeller is a linear-chain conditional random field with two states. It is trained on
documents labelled as good or bad, whose lines all take the document's label at first; the
chain then lets a line's neighbours speak for it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .batches import parts

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
FEATURES = 8
#: A document fails with fewer words than this, or with a larger percentage of repeated words.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
#: The labeller keeps documents of which at least this share of characters is content.
LEAST_CONTENT = 0.5
#: The training sample: so many documents at most, and of each so many stretches of lines.
SAMPLE_DOCUMENTS, STRETCHES, STRETCH_LINES = 3000, 4, 50
CONTENT = 1
SENTENCE_END = re.compile(r"[.!?…][\"'”»)]*$")


@dataclass
class LineModel:
    """Weights of the chain: per state and feature, and from state to state."""

    emission: np.ndarray
    transition: np.ndarray

    def content(self, features: np.ndarray) -> np.ndarray:
        """Which lines the most likely state sequence marks as content (Viterbi)."""
        scores = features @ self.emission.T
        lead = scores[:, CONTENT] - scores[:, 1 - CONTENT]
        (stay_0, up), (down, stay_1) = self.transition.tolist()
        ahead, came_from = 0.0, []
        for k, gain in enumerate(lead.tolist()):
            if k:  # ``ahead``: how far the best path that ends in content leads the other
                to_0, to_1 = ahead + down > stay_0, ahead + stay_1 > up
                came_from.append((to_0, to_1))
                ahead = max(ahead + stay_1, up) - max(ahead + down, stay_0)
            ahead += gain
        state = [ahead > 0]
        for choice in reversed(came_from):
            state.append(choice[state[-1]])
        return np.array(state[::-1], bool)


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more in the text."""
    windows = list(zip(*(words[k:] for k in range(WINDOW_WORDS)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    found, covered = 0, 0
    for start, window in enumerate(windows):
        if often[window] > 1:
            found += start + WINDOW_WORDS - max(covered, start)
            covered = start + WINDOW_WORDS
    return found


def line_features(lines: list[str]) -> np.ndarray:
    """One row of features for each line that has a word."""
    rows, seen = [], set()
    for line in lines:
        words, length = line.count(" ") + 1, len(line)
        symbols = sum(map(line.count, SYMBOLS))
        rows.append((1.0, words < 4, words > 12, symbols > 0, min(1.0, 20 * symbols / length), line in seen,
                     SENTENCE_END.search(line) is None, length > 12 * words))
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, FEATURES)


def train(sequences: list[np.ndarray], labels: list[int], steps: int = 300, rate: float = 4.0) -> LineModel:
    """Fit the chain by gradient ascent on the likelihood of the labels.

    All lines of a sequence carry its label, and all lines weigh the same, so a line that says
    little goes to the more frequent label.
    """
    longest = max(map(len, sequences))
    lines = np.zeros((len(sequences), longest, sequences[0].shape[1]))
    for row, sequence in enumerate(sequences):
        lines[row, :len(sequence)] = sequence
    sizes, labels = np.array(list(map(len, sequences))), np.array(labels)
    there = np.arange(longest) < sizes[:, None]
    weight = np.full(len(sizes), 1 / sizes.sum())
    truth = np.eye(2)[labels]
    model = LineModel(np.zeros((2, lines.shape[2])), np.zeros((2, 2)))
    for _ in range(steps):
        scores = lines @ model.emission.T
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for k in range(1, longest):
            step = np.logaddexp.reduce(forward[:, k - 1, :, None] + model.transition, axis=1) + scores[:, k]
            forward[:, k] = np.where(there[:, k, None], step, forward[:, k - 1])
        for k in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce((backward[:, k + 1] + scores[:, k + 1])[:, None] + model.transition, axis=2)
            backward[:, k] = np.where(there[:, k + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        share = np.exp(forward + backward - total[:, None, None]) * there[..., None]
        emission = np.einsum("nks,nkf,n->sf", truth[:, None] * there[..., None] - share, lines, weight)
        both = np.exp(forward[:, :-1, :, None] + model.transition + (scores + backward)[:, 1:, None]
                      - total[:, None, None, None]) * there[:, 1:, None, None]
        known = truth[:, :, None] * truth[:, None] * (sizes - 1)[:, None, None]
        transition = np.einsum("nst,n->st", known - both.sum(axis=1), weight)
        model = LineModel(model.emission + rate * (emission - 0.001 * model.emission),
                          model.transition + rate * (transition - 0.001 * model.transition))
    return model


def fit_line_model(docs: DataFrame, labels: DataFrame) -> LineModel | None:
    """Train on a bounded sample of the documents whose ``quality`` is 0 or 1 in ``labels``.

    The sample is the labelled documents with the smallest hashes of their ids, so it does not
    change between runs. Without labelled documents of both kinds there is no model.
    """
    some = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("quality", lines.alias("lines"))

    def stretches(lines: list[str]) -> list[bytes]:
        found = line_features(lines)
        if len(found) <= STRETCHES * STRETCH_LINES:
            starts = range(0, len(found), STRETCH_LINES)
        else:
            starts = np.linspace(0, len(found) - STRETCH_LINES, STRETCHES).astype(int)
        return [found[start:start + STRETCH_LINES].tobytes() for start in starts]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            made = pa.array([stretches(x or []) for x in batch["lines"].to_pylist()], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch["quality"], made], ["quality", "stretches"])

    sample = sorted(rows.mapInArrow(features, "quality int, stretches array<binary>").collect())
    known = [quality for quality, found in sample for _ in found]
    sequences = [np.frombuffer(x).reshape(-1, FEATURES) for _, found in sample for x in found]
    return train(sequences, known) if len(set(known)) == 2 else None


def score_quality(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in repeated five-word windows),
    ``base_failed`` (too few or too many repeated words), ``content_share`` (of the characters in
    lines) and ``kept``; columns of these names are replaced. Null text counts as empty and
    fails. Without a model all lines are content.
    """
    def measure(text: str) -> tuple:
        words = text.encode().split()
        counted = len(text) - sum(map(text.count, WHITE_SPACE))
        lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        repeated = repeated_words(words)
        failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
        share = 1.0 if lines else 0.0
        if model and lines:
            sizes = np.array(list(map(len, lines)))
            share = float(sizes[model.content(line_features(lines))].sum() / sizes.sum())
        return (len(words), counted, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, failed,
                share, not failed and share >= LEAST_CONTENT)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found = list(zip(*(measure(text or "") for text in batch["text"].to_pylist()), strict=True)) or [[]] * 8
            made = [pa.array(column, kind) for column, kind in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in others), *made], [*others, *names])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"]
    kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
    docs = docs.drop(*names)
    others = docs.columns
    added = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, content_share double, kept boolean")
    schema = StructType([*docs.schema])
    for field in added.split(", "):
        schema.add(*field.split())
    return docs.mapInArrow(score, schema)

"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from features of the line and its neighbours. It is
fitted on lines of labelled documents, each taking its document's label. A document's score is
the mean probability of good over its lines, found by the forward-backward algorithm and
weighted by line length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import text_of

_LOWER, _UPPER, _DIGIT, _SPACE, _MARK, _SYMBOL, _OTHER = range(7)
_KINDS = 7
_KNOWN = 0x3000
_CHARACTERS_AT_ONCE = 2_000_000


def _kind(code: int) -> int:
    category = unicodedata.category(chr(code))
    if chr(code) in ".,;:!?'\"-()":
        return _MARK
    return {"Ll": _LOWER, "Lu": _UPPER, "Nd": _DIGIT, "Zs": _SPACE, "Cc": _SPACE,
            "L": _OTHER}.get(category, _OTHER if category[0] in "LM" else _SYMBOL)


_KIND_OF = np.array([_kind(code) for code in range(_KNOWN)] + [_OTHER], np.uint8)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the texts, lines per text, and characters per line.

    A line is described by its own shape (length, shares of character kinds, share of different
    words, repeated words, mean word length) and by that of the lines before and after it.
    """
    lines = [line for text in texts for line in text.split("\n")]
    per_text = np.array([text.count("\n") + 1 for text in texts])
    joined = "\n".join(lines)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    length = np.array([len(line) for line in lines])
    owner = np.repeat(np.arange(len(lines)), length + 1)[:len(codes)]
    kinds = np.bincount(owner * _KINDS + _KIND_OF[np.minimum(codes, _KNOWN)],
                        minlength=len(lines) * _KINDS).reshape(-1, _KINDS)
    share = kinds / np.maximum(length, 1)[:, None]
    words = [line.split() for line in lines]
    count = np.array([len(w) for w in words])
    different = np.array([len(set(w)) for w in words])
    own = np.column_stack([
        np.log1p(length), share[:, _UPPER], share[:, _DIGIT], share[:, _MARK], share[:, _SYMBOL],
        different / np.maximum(count, 1), np.log1p(count - different),
        np.log1p(length / np.maximum(count, 1)), length == 0])
    first = np.zeros(len(lines), bool)
    first[np.cumsum(per_text) - per_text] = True
    last = np.roll(first, -1)
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(last[:, None], 0, np.roll(own, -1, axis=0))
    return (np.column_stack([own, before, after, first, last]).astype(float), per_text, length)


@dataclass
class LineField:
    """Weights of a two-label chain: ``weights`` favour good lines, ``moves`` label pairs."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, per_text: np.ndarray):
        """Probability that each line is good, and expected label pairs of all chains."""
        good = ((features - self.centre) / self.scale) @ self.weights[1:] + self.weights[0]
        order = np.argsort(-per_text, kind="stable")
        start = (np.cumsum(per_text) - per_text)[order]
        running = np.searchsorted(-per_text[order], -np.arange(per_text.max()), "left")
        emit = np.column_stack([np.zeros(len(good)), good])
        emit = np.exp(emit - emit.max(axis=1, keepdims=True))
        step, forward, backward = np.exp(self.moves), np.empty_like(emit), np.ones_like(emit)
        for t, n in enumerate(running):
            at = start[:n] + t
            alpha = emit[at] * (forward[at - 1] @ step if t else 1.0)
            forward[at] = alpha / alpha.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(running) - 1, 0, -1):
            at = start[:running[t]] + t
            ahead = emit[at] * backward[at]
            both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            beta = ahead @ step.T
            backward[at - 1] = beta / beta.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def scores(self, texts: list[str]) -> np.ndarray:
        features, per_text, length = line_features(texts)
        good, _ = self.marginals(features, per_text)
        start, weight = np.cumsum(per_text) - per_text, np.maximum(length, 1)
        score = np.add.reduceat(good * weight, start) / np.add.reduceat(weight, start)
        return np.clip(score, 0.0, 1.0)


def fit_line_field(texts: list[str], labels: np.ndarray, steps: int = 150,
                   penalty: float = 1e-3) -> LineField:
    """Maximum conditional likelihood by gradient ascent with per-weight step sizes (Adam)."""
    features, per_text, _ = line_features(texts)
    truth = np.repeat(np.asarray(labels, float), per_text)
    scale = features.std(axis=0)
    model = LineField(features.mean(axis=0), np.where(scale > 0, scale, 1.0),
                      np.zeros(features.shape[1] + 1), np.zeros((2, 2)))
    columns = np.column_stack([np.ones(len(truth)), (features - model.centre) / model.scale])
    stays = np.bincount(np.asarray(labels, int), weights=per_text - 1, minlength=2)
    value = np.zeros(len(model.weights) + 4)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        good, pairs = model.marginals(features, per_text)
        gradient = np.append(columns.T @ (truth - good), (np.diag(stays) - pairs).ravel())
        gradient = gradient / len(truth) - penalty * value
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        value = value + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        model.weights, model.moves = value[:-4], value[-4:].reshape(2, 2)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text", label_column: str = "quality",
                        sample: int = 1500) -> LineField:
    """A field fitted on at most ``sample`` labelled documents, chosen by a hash of their id.

    Rows without a label are left out. With fewer than two different labels there is nothing to
    learn, and the model gives every text that one label (or 1 without any).
    """
    known = labels.where(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("labelled id"), F.col(label_column).cast("int").alias("label"))
    chosen = (docs.select(F.col(id_column).alias("labelled id"), text_of(text_column).alias("text"))
              .join(known.orderBy(F.xxhash64("labelled id"), "label").limit(sample),
                    "labelled id").toPandas())
    if chosen["label"].nunique() < 2:
        chosen = pd.DataFrame({"text": ["good", "bad"], "label": chosen["label"].max()}).fillna(1)
    return fit_line_field(list(chosen["text"]), chosen["label"].to_numpy())


def score_quality(docs: DataFrame, model: LineField, text_column: str = "text",
                  threshold: float = 0.7) -> DataFrame:
    """``docs`` with the columns ``score`` (0 to 1) and ``predicted`` (1: keep) added.

    Every whole text is scored; a missing text counts as empty, which is one empty line.
    """
    score = _scorer(model)
    return (docs.withColumn("score", score(text_of(text_column)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good_documents(docs: DataFrame, model: LineField, text_column: str = "text",
                        threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more."""
    return docs.where(_scorer(model)(text_of(text_column)) >= threshold)


def _scorer(model: LineField):
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            ends = texts.str.len().cumsum().to_numpy()
            part = (ends - 1) // _CHARACTERS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
            yield pd.Series(np.concatenate([
                model.scores(texts.iloc[a:b].tolist())
                for a, b in zip(cuts, cuts[1:], strict=False)]))

    return score

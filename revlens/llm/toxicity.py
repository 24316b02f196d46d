"""Toxicity by a chain of linear classifiers.

Labels only say toxic or not, so categories come from the data: terms that tell toxic documents
apart fall into two kinds by which of them occur together. Categories are predicted one after the
other. Each model sees which telling terms a text holds and the probabilities of the categories
before it; in training these come from models that had not seen the document (out-of-fold), so later
models learn how far to trust earlier ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import broadcast_if_small, text_of

CATEGORIES = ("first_kind", "second_kind", "toxic")
#: First letters that stand for words with common beginnings.
_STEMS = (4, 5, 6, 7)
_WORDS = re.compile(r"\w+")


def _terms(text: Column) -> Column:
    """Different words of a text, and the stems (first letters, marked) of longer ones."""
    words = F.array_distinct(F.split(F.lower(text), r"(?U)\W+"))

    def stems(n: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) > n),
                           lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    return F.array_distinct(F.concat(words, *map(stems, _STEMS)))


@dataclass
class Present:
    """Which terms texts hold (``row`` holds ``term``), and further columns of numbers."""

    row: np.ndarray
    term: np.ndarray
    n_terms: int
    more: np.ndarray

    @classmethod
    def of(cls, texts: pd.Series, place: dict[str, int]) -> Present:
        row, term = [], []
        for number, text in enumerate(texts):
            found = {place.get(name) for word in set(_WORDS.findall(text.lower()))
                     for name in (word, *(word[:n] + "*" for n in _STEMS if len(word) > n))}
            found.discard(None)
            row += [number] * len(found)
            term += found
        return cls(np.array(row, int), np.array(term, int), len(place), np.empty((len(texts), 0)))

    def where(self, chosen: np.ndarray) -> Present:
        number = np.cumsum(chosen) - 1
        held = chosen[self.row]
        return Present(number[self.row[held]], self.term[held], self.n_terms, self.more[chosen])

    def with_column(self, column: np.ndarray) -> Present:
        return Present(self.row, self.term, self.n_terms, np.column_stack([self.more, column]))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Base weight, term weights and further weights, summed per text."""
        of_terms, of_more = weights[1:self.n_terms + 1], weights[self.n_terms + 1:]
        return (weights[0] + self.more @ of_more
                + np.bincount(self.row, of_terms[self.term], len(self.more)))

    def summed(self, values: np.ndarray) -> np.ndarray:
        """For every weight, the sum of ``values`` over the texts it applies to."""
        return np.concatenate([[values.sum()],
                               np.bincount(self.term, values[self.row], self.n_terms),
                               values @ self.more])


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_logistic(texts: Present, truth: np.ndarray, penalty: float = 0.05,
                 steps: int = 15) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the first weight is the base.

    Each step is solved by conjugate gradients, so no matrix of all pairs of terms is ever made.
    """
    ridge = np.full(1 + texts.n_terms + texts.more.shape[1], penalty)
    ridge[0] = 1e-3

    def loss(weights: np.ndarray) -> float:
        margin = texts.times(weights)
        return float(np.logaddexp(0, margin).sum() - truth @ margin + ridge @ weights**2 / 2)

    weights = np.zeros(len(ridge))
    now = loss(weights)
    for _ in range(steps):
        p = _probability(texts.times(weights))
        slope = texts.summed(truth - p) - ridge * weights
        move = _solve(lambda v, p=p: texts.summed(p * (1 - p) * texts.times(v)) + ridge * v, slope)
        while (after := loss(weights + move)) > now and np.abs(move).max() > 1e-6:
            move = move / 2
        if now - after < 1e-3 * now:
            break
        weights, now = weights + move, after
    return weights


def _solve(times, right: np.ndarray, steps: int = 25) -> np.ndarray:
    """``x`` with ``times(x)`` near ``right`` by conjugate gradients; later steps mend the rest."""
    x, rest = np.zeros(len(right)), right.copy()
    way, size = rest, rest @ rest
    least = 1e-4 * size
    for _ in range(steps):
        if size <= least:
            break
        turned = times(way)
        far = size / (way @ turned)
        x, rest = x + far * way, rest - far * turned
        size, before = rest @ rest, size
        way = rest + size / before * way
    return x


@dataclass
class Chain:
    terms: list[str]
    weights: list[np.ndarray]

    def probabilities(self, texts: pd.Series) -> np.ndarray:
        """One column per category, each computed with those before it as inputs."""
        present = Present.of(texts, {term: i for i, term in enumerate(self.terms)})
        for weights in self.weights:
            present = present.with_column(_probability(present.times(weights)))
        return present.more


def kinds_of_terms(texts: Present, toxic: np.ndarray, steps: int = 100) -> np.ndarray:
    """Whether each term belongs to the second of two kinds, by what it occurs with when toxic.

    The kinds are the sides of the second singular vector of the table of documents and terms,
    scaled by how often each occurs: the split that separates terms that rarely occur together.
    """
    held = texts.where(toxic > 0)
    of_term = np.bincount(held.term, minlength=texts.n_terms)
    by_term = 1 / np.sqrt(np.maximum(of_term, 1))
    by_text = 1 / np.maximum(np.bincount(held.row, minlength=len(held.more)), 1)
    first = np.sqrt(of_term) / max(np.sqrt(of_term.sum()), 1)
    side = np.random.default_rng(0).standard_normal(texts.n_terms)
    for _ in range(steps):
        side = side - first * (first @ side)
        of_text = by_text * np.bincount(held.row, (by_term * side)[held.term], len(held.more))
        side = by_term * np.bincount(held.term, of_text[held.row], texts.n_terms)
        side = side / max(np.sqrt(side @ side), 1e-300)
    return side < 0


def fit_chain(terms: list[str], present: Present, toxic: np.ndarray, folds: int = 3) -> Chain:
    second = kinds_of_terms(present, toxic)
    truths = [toxic * (np.bincount(present.row, kind[present.term], len(toxic)) > 0)
              for kind in (~second, second)]
    fold, chain = np.arange(len(toxic)) % folds, Chain(terms, [])
    for known in (*truths, toxic):
        unseen = np.zeros(len(toxic))
        for k in range(folds):
            model = fit_logistic(present.where(fold != k), known[fold != k])
            unseen[fold == k] = _probability(present.where(fold == k).times(model))
        chain.weights.append(fit_logistic(present, known))
        present = present.with_column(unseen)
    return chain


def train_toxicity_chain(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", label_column: str = "toxic",
                         least_surplus: float = 3.0, least_documents: int = 5,
                         sample: int = 5000, broadcast_rows: int = 2_000_000) -> Chain:
    """Learn the chain from labelled documents.

    Terms are counted over all labelled documents; those stand out that at least
    ``least_documents`` hold, and toxic ones by ``least_surplus`` standard deviations more often
    than chance. All of them are used. The weights are fitted on at most ``sample`` labelled
    documents, chosen by a hash of their id; only their telling terms reach the driver.
    """
    known = labels.where(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("toxic"))
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    labelled = texts.join(broadcast_if_small(known, broadcast_rows), "id")
    share = min(max(known.agg(F.avg("toxic")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    surplus = (F.sum("toxic") - share * F.count("*")) / F.sqrt(F.count("*") * share * (1 - share))
    telling = (labelled.select("toxic", F.explode(_terms(F.col("text"))).alias("term"))
               .groupBy("term").agg(surplus.alias("surplus"), F.count("*").alias("n"))
               .where((F.col("n") >= least_documents) & (F.col("surplus") >= least_surplus)))
    chosen = sorted(row["term"] for row in telling.select("term").collect())
    place = {term: i for i, term in enumerate(chosen)}

    @F.pandas_udf("array<int>")
    def held_terms(texts: pd.Series) -> pd.Series:
        found = Present.of(texts, place)
        ends = np.searchsorted(found.row, np.arange(1, len(texts)))
        return pd.Series(np.split(found.term, ends) if len(texts) else [], dtype=object)

    drawn = (texts.join(known.orderBy(F.xxhash64("id"), "toxic").limit(sample), "id")
             .select("toxic", held_terms("text").alias("terms")).toPandas())
    present = Present(np.repeat(np.arange(len(drawn)), drawn["terms"].str.len().to_numpy(int)),
                      np.concatenate([np.empty(0, int), *drawn["terms"]]).astype(int), len(chosen),
                      np.empty((len(drawn), 0)))
    return fit_chain(chosen, present, drawn["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, chain: Chain, id_column: str = "doc_id",
                   text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """``(<id_column>, first_kind, second_kind, toxic, is_toxic)`` for every whole text.

    The first three are probabilities. A missing text counts as empty and gets the base rates.
    """
    @F.pandas_udf(", ".join(f"{name} double" for name in CATEGORIES))
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.probabilities(texts), columns=list(CATEGORIES))

    return (docs.select(id_column, score(text_of(text_column)).alias("score"))
            .select(id_column, "score.*")
            .withColumn("is_toxic", (F.col("toxic") >= threshold).cast("int")))

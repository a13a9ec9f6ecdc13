"""Toxicity by multiple-instance learning: document labels train a scorer of sentences.

A document is toxic if at least one of its sentences is, but labels name only
documents. Each sentence gets a probability from the words in it, and a noisy-or
combines them: a document is clean only if every sentence is. The weights are
fitted so that the combined probability matches the document labels, which makes
the sentences that carry the offence stand out; those are then reported.

A word counts through its own weight and those of its beginnings, so that
inflected forms share what is known of their stem.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Labelled documents of each class that the fit reads at most, the longest text among them, and their characters together.
FIT_DOCUMENTS = 3_000
FIT_CHARS = 200_000
FIT_CHARS_TOGETHER = 20_000_000
FEATURES = 1 << 18
STEMS = range(3, 9)
#: Features in fewer documents than one of this many, or than three, are left out: they tell documents, not meanings.
RARE = 400
STEPS = 200
LEARNING_RATE = 0.3
SHRINKAGE = 1e-4
THRESHOLD = 0.3
REMEMBERED_WORDS = 300_000
#: Words, and the marks that end a sentence.
TOKEN = re.compile(r"[^\W_]+|[.!?\n]")
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]?")
ENDS = frozenset(".!?\n")


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its beginnings."""
    stems = [word[:n] for n in STEMS if n < len(word)]
    return [zlib.crc32(f.encode()) % FEATURES for f in [f"={word}", *stems, word]]


def _split(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


@dataclass
class SentenceScorer:
    """Fitted weights; ``bias`` is the logit of a sentence without known words."""

    weights: np.ndarray
    bias: float

    def word_scores(self) -> dict[str, float]:
        """A table of word weights that fills itself as words are looked up."""
        scorer = self

        class Known(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= REMEMBERED_WORDS:
                    self.clear()
                score = np.nan if word in ENDS else float(scorer.weights[word_features(word)].sum())
                self[word] = score
                return score

        return Known()

    def sentence_logits(self, text: str | None, known: dict[str, float]) -> np.ndarray:
        """One logit per sentence that has words."""
        scores = np.array([known[w] for w in _split(text)], dtype=np.float64)
        if not len(scores):
            return np.empty(0)
        ends = np.isnan(scores)
        sentence = np.cumsum(ends)
        words = ~ends
        sums = np.bincount(sentence[words], weights=scores[words], minlength=1)
        return sums[np.bincount(sentence[words], minlength=1) > 0] + self.bias


def noisy_or(logits: np.ndarray) -> float:
    """Probability that at least one of several independent sentences offends."""
    return float(-np.expm1(-np.logaddexp(0, logits).sum()))


def fit_sentences(
    texts: Iterable[str | None], labels: Iterable[int], importance: Iterable[float] | None = None
) -> SentenceScorer:
    """Fit sentence weights to document labels by gradient steps on the noisy-or likelihood.

    ``importance`` says how many documents each one stands for (1 by default).
    """
    y = np.asarray(list(labels), dtype=np.float64)
    share = np.ones(len(y)) if importance is None else np.asarray(list(importance), dtype=np.float64)
    share = share / max(1e-9, share.sum())
    vocabulary: dict[str, int] = {}
    word_ids, sentence_ids, document_ids = array("i"), array("i"), array("i")
    for n, text in enumerate(texts):
        inside = False
        for token in _split(text):
            if token in ENDS:
                inside = False
                continue
            if not inside:
                document_ids.append(n)
                inside = True
            word_ids.append(vocabulary.setdefault(token, len(vocabulary)))
            sentence_ids.append(len(document_ids) - 1)
    weights, bias = np.zeros(FEATURES), -5.0
    if not word_ids:
        return SentenceScorer(weights, bias)
    words, sentences, documents = (np.frombuffer(x, dtype=np.int32) for x in (word_ids, sentence_ids, document_ids))
    feature, owner = _common_features(list(vocabulary), words, documents[sentences], len(y))

    squares, bias_squares = np.full(FEATURES, 1e-6), 1e-6
    for _ in range(STEPS):
        of_word = np.bincount(owner, weights[feature], minlength=len(vocabulary))
        logits = bias + np.bincount(sentences, of_word[words], minlength=len(documents))
        chance = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        hazard = np.bincount(documents, np.logaddexp(0, logits), minlength=len(y))
        pull = np.where(y > 0, -1 / np.expm1(np.clip(hazard, 1e-6, 50)), 1.0) * share
        slope = pull[documents] * chance
        by_word = np.bincount(words, slope[sentences], minlength=len(vocabulary))
        gradient = np.bincount(feature, by_word[owner], minlength=FEATURES) + SHRINKAGE * weights
        squares += gradient**2
        weights -= LEARNING_RATE * gradient / np.sqrt(squares)
        step = slope.sum()
        bias_squares += step**2
        bias -= LEARNING_RATE * step / np.sqrt(bias_squares)
    return SentenceScorer(weights, float(bias))


def _common_features(
    vocabulary: list[str], words: np.ndarray, documents: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """The features of all words and the words they belong to, without features of too few documents."""
    sizes, flat = array("i"), array("i")
    for word in vocabulary:
        own = word_features(word)
        sizes.append(len(own))
        flat.extend(own)
    feature, times = np.frombuffer(flat, dtype=np.int32), np.frombuffer(sizes, dtype=np.int32)
    first = np.cumsum(times) - times
    met = np.zeros(FEATURES, dtype=np.int64)
    for own_words in np.split(words, np.nonzero(np.diff(documents))[0] + 1):
        used = np.unique(own_words)
        many = times[used]
        place = np.arange(many.sum()) + np.repeat(first[used] - np.cumsum(many) + many, many)
        met[np.unique(feature[place])] += 1
    common = met[feature] >= max(3, n // RARE)
    return feature[common], np.repeat(np.arange(len(times), dtype=np.int32), times)[common]


def fit_from_labels(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> SentenceScorer:
    """Fit on at most ``most`` labelled documents of each class, chosen by the hash of their id.

    ``labels(doc_id, toxic)``; other labels than 0 and 1 are ignored. Documents
    of more than ``FIT_CHARS`` characters are scored like all others, but not
    used to fit; nor are those beyond ``FIT_CHARS_TOGETHER`` characters of a class,
    in the order of the hash.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    total = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = [
        usable.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for toxic in (0, 1)
    ]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = docs.select("doc_id", "text").where(F.length("text") <= FIT_CHARS).join(sample, "doc_id")
    so_far = F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    texts = texts.withColumn("so_far", so_far).where(F.col("so_far") <= FIT_CHARS_TOGETHER)
    rows = texts.select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text", "toxic"])
    importance = rows["toxic"].map(total) / rows.groupby("toxic")["toxic"].transform("size")
    return fit_sentences(rows["text"], rows["toxic"], importance)


def toxicity(text: Column, scorer: SentenceScorer, threshold: float = THRESHOLD) -> Column:
    """A struct of ``score`` and ``offending`` for a text column; see :func:`score_documents`."""
    shared = SparkSession.active().sparkContext.broadcast(scorer)

    @F.pandas_udf("score double, offending array<string>")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known = model.word_scores()
        for texts in batches:
            logits = [model.sentence_logits(t, known) for t in texts]
            score = [noisy_or(z) for z in logits]
            offending = [_offending(t, z) if p >= threshold else [] for t, z, p in zip(texts, logits, score)]
            yield pd.DataFrame({"score": score, "offending": offending})

    return scores(text)


def score_documents(docs: DataFrame, scorer: SentenceScorer, threshold: float = THRESHOLD) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, score, predicted, offending)``, one row per document.

    ``score`` is the probability that the text offends, ``predicted`` is 1 from
    ``threshold`` on, and ``offending`` lists the sentences of a text predicted 1
    that are likelier to offend than not, or else its likeliest one. Null, empty
    and wordless texts score 0. Repeated rows and null ids keep their rows; other
    columns are ignored.
    """
    scored = docs.select("doc_id", toxicity(F.col("text"), scorer, threshold).alias("found"))
    predicted = (F.col("found.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "found.score", predicted, "found.offending")


def without_toxic(docs: DataFrame, scorer: SentenceScorer, threshold: float = THRESHOLD) -> DataFrame:
    """``docs``, with all columns, but for those that score ``threshold`` or more."""
    return docs.where(toxicity(F.col("text"), scorer, threshold)["score"] < threshold)


def _offending(text: str, logits: np.ndarray) -> list[str]:
    sentences = [s.strip() for s in SENTENCE.findall(text) if TOKEN.sub(_blank_mark, s) != s]
    return [s for s, z in zip(sentences, logits) if z >= min(0.0, logits.max())]


def _blank_mark(match: re.Match) -> str:
    return match[0] if match[0] in ENDS else ""

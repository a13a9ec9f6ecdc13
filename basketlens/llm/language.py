"""Language identification by known words first, and by ever shorter pieces of unknown ones.

Each language has log frequencies of words and of character n-grams. A word that
the model knows counts with its own frequencies. An unknown word counts with those
of its longest n-grams that the model knows: if none of its five-letter pieces is
known, its four-letter pieces are tried, and so on down to single letters.

The frequencies come from a bounded part of the labelled documents, counted by
Spark; only the most frequent words and n-grams reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of labelled text that the model is fitted to, for each language, about.
FIT_CHARS = 2_000_000
#: Words, and n-grams of each length, that the model keeps: the most frequent ones.
KEPT_WORDS = 100_000
KEPT_PIECES = 50_000
LONGEST_PIECE = 5
MOST_LANGUAGES = 500
#: With many languages fewer words are kept, so that no table holds more numbers than this.
LARGEST_TABLE = 5_000_000
SMOOTHING = 0.5
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 64
WORD = re.compile(r"[^\W\d_]+")
EDGE = "\n"
UNKNOWN = "und"


def pieces(word: str, size: int) -> list[str]:
    """The n-grams of a word whose ends are marked, in order; none if it is shorter."""
    marked = f"{EDGE}{word}{EDGE}" if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies of words (size 0) and n-grams by their size, one per language, as float32 bytes."""

    languages: list[str]
    known: dict[int, dict[str, bytes]]

    def word_scores(self, word: str) -> bytes:
        """Log frequencies of a lower-case word, or the mean of its longest known n-grams; zeros if it has none."""
        own = self.known[0].get(word)
        if own:
            return own
        for size in range(LONGEST_PIECE, 0, -1):
            found = [f for f in map(self.known[size].get, pieces(word, size)) if f]
            if found:
                return self._rows(found).mean(axis=0).tobytes()
        return np.zeros(len(self.languages), dtype=np.float32).tobytes()

    def _rows(self, found: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(found), dtype=np.float32).reshape(-1, len(self.languages))

    def remembering(self) -> dict[str, bytes]:
        """A table of word scores that fills itself as words are looked up; long words are not kept."""
        scores_of = self.word_scores

        class Remembered(dict):
            def __missing__(self, word: str) -> bytes:
                found = scores_of(word)
                if len(word) <= LONGEST_REMEMBERED:
                    self[word] = found
                return found

        return Remembered()

    def predict(self, text: str | None, remembered: dict[str, bytes]) -> tuple[str, float]:
        """The likeliest language of a text and its likelihood for an average word, against all languages."""
        words = WORD.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNKNOWN, 0.0
        if len(remembered) > REMEMBERED_WORDS:
            remembered.clear()
        mean = self._rows([remembered[w] for w in words]).mean(axis=0, dtype=np.float64)
        share = np.exp(mean - mean.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and n-grams of ``(lang, text)`` rows with the times they occur in each language."""
    words: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            words[lang].update(WORD.findall(text.lower()))
    for lang, found in words.items():
        for size in range(LONGEST_PIECE + 1):
            counts = found if size == 0 else Counter()
            if size:
                for word, n in found.items():
                    for piece in pieces(word, size):
                        counts[piece] += n
            columns = [[lang] * len(counts), [size] * len(counts), list(counts), list(counts.values())]
            types = (pa.string(), pa.int32(), pa.string(), pa.int64())
            names = ["lang", "size", "piece", "n"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def fit_languages(docs: DataFrame, most_chars: int = FIT_CHARS) -> LanguageModel:
    """Fit to ``docs(doc_id, text, lang)``, rows without ``text`` or ``lang`` left out.

    Of a language with more than ``most_chars`` characters, documents are chosen
    by the hash of their id until about that many are read.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).limit(MOST_LANGUAGES + 1).toPandas()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"there are more than {MOST_LANGUAGES} languages")
    languages = sorted(sizes["lang"])
    if not languages:
        return LanguageModel([], {})
    sizes["part"] = most_chars / sizes["chars"].clip(lower=1)
    parts = F.broadcast(docs.sparkSession.createDataFrame(sizes[["lang", "part"]]))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("part") * (1 << 20)
    counted = labelled.join(parts, "lang").where(drawn).select("lang", "text").mapInArrow(
        _count_words, "lang string, size int, piece string, n long"
    )
    of_language = F.struct("lang", "n")
    totals = counted.groupBy("size", "piece", "lang").agg(F.sum("n").alias("n")).groupBy("size", "piece").agg(
        F.sum("n").alias("total"), F.collect_list(of_language).alias("by_language")
    ).checkpoint()
    known = {}
    for size in range(LONGEST_PIECE + 1):
        kept = min(KEPT_PIECES if size else KEPT_WORDS, LARGEST_TABLE // len(languages))
        most = totals.where((F.col("size") == size) & (F.col("total") > 1)).orderBy(F.desc("total"), "piece").limit(kept)
        known[size] = _frequencies(most.select("piece", "by_language").toPandas(), languages)
    return LanguageModel(languages, known)


def _frequencies(found: pd.DataFrame, languages: list[str]) -> dict[str, bytes]:
    """Smoothed log frequencies of each piece in each language."""
    place = {lang: n for n, lang in enumerate(languages)}
    counts = np.full((len(found), len(languages)), SMOOTHING)
    for row, by_language in enumerate(found["by_language"]):
        for entry in by_language:
            counts[row, place[entry["lang"]]] += entry["n"]
    logs = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    return {piece: own.tobytes() for piece, own in zip(found["piece"], logs)}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added, one row per document.

    ``score`` is the likelihood of the predicted language for an average word of
    the text, against all languages: near 1 for a plain text, lower for a mixed or
    strange one. Texts that are null or have no letter get ``und`` and 0, and so do
    all texts if the model knows no language. Ties go to the language that sorts
    first. Repeated rows keep their rows, and columns of ``docs`` with the added
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, remembered = shared.value, shared.value.remembering()
        for texts in batches:
            yield pd.DataFrame([own.predict(t, remembered) for t in texts], columns=["lang_pred", "score"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predicted("text")).select(*others, "_found.lang_pred", "_found.score")

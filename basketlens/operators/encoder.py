"""Brand text encoding into 384-dimension unit vectors.

The encoder is a function from a list of texts to one vector each, for example a
sentence model's own batch call; the default hashes character n-grams and needs no
model. Texts found in a table of known vectors never reach Python. Vectors of
different encoders cannot be compared, so ``source`` tells them apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 384
NGRAM_SIZES = (2, 3, 4)


def hashed_ngram_vector(text: str, dims: int = DIMENSIONS) -> np.ndarray:
    """Signed feature hashing of the padded, lower-cased text's character n-grams, unit length."""
    v = np.zeros(dims, dtype=np.float64)
    padded = f" {text.lower().strip()} "
    for n in NGRAM_SIZES:
        for i in range(max(1, len(padded) - n + 1)):
            h = xxhash.xxh64_intdigest(padded[i:i + n])
            v[h % dims] += 1.0 if (h >> 63) == 0 else -1.0
    norm = np.linalg.norm(v)
    return v / norm if norm > 0 else v


def hashed_ngram_vectors(texts: list[str]) -> list[np.ndarray]:
    return [hashed_ngram_vector(t) for t in texts]


def encode_texts(texts: DataFrame, encode: Callable[[list[str]], object] = hashed_ngram_vectors) -> DataFrame:
    """``(text, embedding)`` for every row of ``texts(text)``, encoded batch by batch in the tasks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = encode(batch["text"].tolist()) if len(batch) else []
            yield pd.DataFrame({"text": batch["text"], "embedding": [np.asarray(v, np.float32) for v in vectors]})

    return texts.select("text").mapInPandas(run, "text string, embedding array<float>")


def encode_brands(
    texts: DataFrame,
    known_vectors: DataFrame,
    encode: Callable[[list[str]], object] = hashed_ngram_vectors,
    encoder_name: str = "hashed_ngrams",
) -> DataFrame:
    """``(text, embedding, source)`` for every distinct text: the known vector, else the encoder's."""
    distinct = texts.select("text").where(F.col("text").isNotNull()).distinct()
    known = distinct.join(known_vectors.select("text", "embedding"), "text")
    encoded = encode_texts(distinct.join(known_vectors, "text", "left_anti"), encode)
    return known.withColumn("source", F.lit("vector_table")).unionByName(
        encoded.withColumn("source", F.lit(encoder_name))
    )

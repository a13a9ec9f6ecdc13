"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens (its ids and one end token) is cut into as many full
sequences as fit, and the rest into pieces whose lengths are the binary digits
of what is left. Every piece is a sequence of its own whose length is a power
of two: no sequence crosses documents and none needs padding. Sequences of
equal length share a ``bucket``, so that a trainer can batch them without
padding either; write with ``partitionBy("bucket")`` to keep them in folders.

Documents are handled one by one where they are read: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tokens import WordTokenizer

END_OF_TEXT = 1
SEQUENCE_LENGTH = 2048
FLUSH_TOKENS = 1_000_000
TEXTS_AT_ONCE = 256
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def binary_lengths(n: int, longest: int = SEQUENCE_LENGTH) -> list[int]:
    """Piece lengths of n tokens, longest first: full sequences, then the binary digits of the rest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = SEQUENCE_LENGTH) -> DataFrame:
    """``docs(doc_id, text)`` to one row per sequence.

    Columns: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``,
    ``offset`` (always 0) and ``bucket`` (log2 of the length).

    A null or empty text is one sequence that holds only the end token. Rows
    with a null or repeated ``doc_id`` are packed each for itself. Other columns
    are ignored; an empty table gives no rows. ``longest`` is a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer(tokenizer_path), np.array([END_OF_TEXT], dtype="<u4")
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for doc, ids in zip(part.column(0).to_pylist(), tokenizer.ids(part.column(1).to_pylist())):
                    ids = np.concatenate([ids, end])
                    start = 0
                    for length in binary_lengths(len(ids), longest):
                        rows.append((doc, start, length, ids[start:start + length].tobytes(), len(ids)))
                        start += length
                    held += len(ids)
                    if held >= FLUSH_TOKENS:
                        yield _batch(rows)
                        rows, held = [], 0
        if rows:
            yield _batch(rows)

    packed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(pieces, PIECES)
    return packed.select(
        "*",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"),
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
    names = ("doc_id", "start", "length", "ids", "doc_tokens")
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=list(names))

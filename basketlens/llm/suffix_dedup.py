"""Removing passages that repeat byte for byte across documents, by suffix arrays.

Every string of ``length`` bytes (a window) that also starts earlier in the corpus
is removed; the earliest occurrence stays.

1. *Candidates.* In each window the 32-byte piece with the smallest hash is its
   anchor. Equal windows have equal anchors, so a window whose anchor occurs only
   once in the corpus cannot repeat. Neighbouring windows mostly share an anchor;
   such a run of windows and the bytes it covers make a passage. Passages meet by
   anchor. Equal ones are counted once: all but the first repeat it as a whole.
2. *Shards.* Different passages around one anchor may still share windows. They
   are read, ordered by document and cut into shards of bounded size. For each
   shard a suffix array and its common prefixes are built: neighbours that share a
   whole window are repeats, and the first of them in the corpus stays.
3. *Merging.* The distinct windows of each shard are looked up by binary search
   among those of the shards before it.

Anchors that occur in very many documents are split into windows. Spark finds the
first place of each window by a grouped minimum, which is combined before the
shuffle, and marks the others by a join that it can split, so no task holds all
copies of a frequent passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.suffix_arrays import common_prefixes, eight_bytes, suffix_array
from basketlens.llm.storage import checkpoint_and_release
from basketlens.session import checkpoint_root

WINDOW = 100
ANCHOR = 32
BLOCK_BYTES = 1 << 18
SHARD_BYTES = 1 << 20
TASK_BYTES = 3 << 20
PASSAGES_PER_TASK = 150_000
#: Anchors of more passages than this are split.
FREQUENT = 150_000
#: Up to so many names of texts are sent to every task.
MOST_SENT_NAMES = 500_000
#: Anchors are tallied in this many parts; a part far above the average holds a frequent anchor, and is split.
TALLIES = 1 << 16
LAST_ID = (1 << 63) - 1
PASSAGES = "anchor long, content long, doc_order long, tie long, place long"
WINDOWS = "content long, doc_order long, tie long, start long"
SPANS = "doc_order long, tie long, start long, end long, anchor long"


def _mixed(z: np.ndarray) -> np.ndarray:
    for shift, factor in ((31, 0xBF58476D1CE4E5B9), (29, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return z ^ (z >> np.uint64(32))


def _piece_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    hashes, width, factor = text.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = width * 2, factor * factor % (1 << 64)
    return _mixed(hashes)


def _extreme(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def find_anchors(text: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in texts that are joined to one array and stop at ``ends``.

    Returns for each run its anchor, start, number of windows, and 2 if the anchor
    occurs more than once in these texts, else 1.
    """
    if len(text) < window:
        return tuple(np.empty(0, dtype=t) for t in (np.int64,) * 4)
    hashes = _piece_hashes(text)
    pieces = window - ANCHOR + 1
    least = _extreme(hashes, pieces, np.minimum)
    at = np.arange(len(least))
    valid = at + window <= np.repeat(ends, np.diff(ends, prepend=0))[: len(least)]
    breaks = np.concatenate([[True], (least[1:] != least[:-1]) | ~valid[:-1] | (np.diff(valid.astype(np.int8)) != 0)])
    starts = np.nonzero(breaks)[0]
    sizes = np.diff(starts, append=len(least))
    real = valid[starts]
    starts, sizes = starts[real], sizes[real]
    padding = np.zeros(pieces - 1, dtype=np.uint64)
    served = _extreme(np.concatenate([padding, np.where(valid, least, 0), padding]), pieces, np.maximum)
    places = hashes[served == hashes]
    known, times = np.unique(places, return_counts=True)
    anchors = least[starts]
    seen = np.minimum(times[np.searchsorted(known, anchors)], 2)
    return anchors.view(np.int64), starts, sizes, seen


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in blocks of bounded size, each with its texts as one array and their ends."""
    for batch in batches:
        lengths = pc.binary_length(batch.column("octets")).to_pylist()
        first = 0
        while first < batch.num_rows:
            last = first + 1
            size = lengths[first]
            while last < batch.num_rows and size + lengths[last] <= BLOCK_BYTES:
                size += lengths[last]
                last += 1
            block = batch.slice(first, last - first)
            joined = b"".join(block.column("octets").to_pylist())
            yield block, np.frombuffer(joined, dtype=np.uint8), np.cumsum(lengths[first:last])
            first = last


def _tally_parts(window: int):
    """Numbers of passages by part of the anchors."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TALLIES, dtype=np.int64)
        for _, text, ends in _blocks(batches):
            counts += np.bincount(find_anchors(text, ends, window)[0] % TALLIES, minlength=TALLIES)
        parts = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(counts[parts])], names=["part", "n"])

    return tally


def _passage_rows(window: int, frequent: np.ndarray):
    """Passages of texts, but for those of anchors in the parts ``frequent``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, text, ends in _blocks(batches):
            runs = find_anchors(text, ends, window)
            anchors, starts, sizes, times = (c[~np.isin(runs[0] % TALLIES, frequent)] for c in runs)
            content = _passage_hashes(eight_bytes(text), starts, sizes, window)
            *name, start = _places(block, ends, starts)
            place = start << 32 | sizes << 1 | (times > 1)
            yield _batch((anchors, content, *name, place), PASSAGES)

    return rows


def _window_rows(window: int, frequent: np.ndarray):
    """The windows of texts whose anchors are in the parts ``frequent``, one by one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, text, ends in _blocks(batches):
            anchors, starts, sizes, _ = find_anchors(text, ends, window)
            often = np.isin(anchors % TALLIES, frequent)
            starts, sizes = starts[often], sizes[often]
            apart = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            content = _window_hashes(eight_bytes(text), apart, window).view(np.int64)
            yield _batch((content, *_places(block, ends, apart)), WINDOWS)

    return rows


def _places(block: pa.RecordBatch, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc_order``, ``tie`` and offset in its text for each position of a block's joined texts."""
    row = np.searchsorted(ends, at, side="right")
    begins = np.concatenate([[0], ends[:-1]])
    return block.column("doc_order").to_numpy()[row], block.column("tie").to_numpy()[row], at - begins[row]


def _batch(columns: tuple[np.ndarray, ...], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _passage_hashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """A hash of each run's bytes: of windows that cover them, and of their number."""
    mixed = _window_hashes(words, starts + sizes - 1, window) + sizes.astype(np.uint64)
    at = np.zeros_like(starts)
    left = np.arange(len(starts))
    while len(left):
        mixed[left] = _mixed(mixed[left]) ^ _window_hashes(words, starts[left] + at[left], window)
        at[left] += window
        left = left[at[left] < sizes[left]]
    return mixed.view(np.int64)


def _count_copies_once(window: int):
    """Among passages that meet by anchor: spans of copies, and with an ``anchor`` those to be compared further."""

    def resolve(table: pa.Table) -> pa.Table:
        names = ("anchor", "content", "doc_order", "tie", "place")
        columns = [table[name].to_numpy() for name in names]
        order = np.lexsort(columns[::-1])
        anchor, content, doc, tie, place = (c[order] for c in columns)
        n = len(order)
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        copy = (doc != doc[first]) | (tie != tie[first]) | (place != place[first])
        group = np.cumsum(new_anchor) - 1
        several = (np.bincount(group, new) > 1)[group]
        inner = (place & 1).astype(bool)
        inner = np.bincount(group, inner)[group] > 0
        compared = new & (several | inner)
        kept = copy | compared
        start, sizes = place[kept] >> 32, (place[kept] & 0xFFFFFFFF) >> 1
        further = pa.array(anchor[kept], pa.int64(), mask=~compared[kept])
        arrays = [doc[kept], tie[kept], start, start + sizes + window - 1]
        return pa.table([*map(pa.array, arrays), further], names=["doc_order", "tie", "start", "end", "anchor"])

    return resolve


def _window_hashes(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A hash of the whole window at each start, from the text's :func:`eight_bytes`."""
    mixed = np.full(len(starts), window, dtype=np.uint64)
    for at in [*range(0, window - 8, 8), window - 8]:
        mixed = _mixed(mixed ^ words[starts + at]) + np.uint64(at + 1)
    return mixed


def repeated_windows(passages: list[bytes], window: int, shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For passages in corpus order, the offsets of the windows that start earlier too."""
    sizes = np.array([len(p) for p in passages])
    repeated: list[np.ndarray] = []
    known = np.empty(0, dtype=np.uint64)
    first = 0
    while first < len(passages):
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), shard_bytes, side="right")))
        text = np.frombuffer(b"".join(passages[first:last]), dtype=np.uint8)
        ends = np.cumsum(sizes[first:last])
        real = np.arange(len(text)) + window <= np.repeat(ends, sizes[first:last])

        order = suffix_array(text)
        new = common_prefixes(text, order) < window
        group = np.cumsum(new) - 1
        kept = real[order]
        starts, group = order[kept], group[kept]
        bounds = np.nonzero(np.concatenate([[True], group[1:] != group[:-1]]))[0]
        earliest = np.minimum.reduceat(starts, bounds)
        hashes = _window_hashes(eight_bytes(text), earliest, window)
        place = np.searchsorted(known, hashes)
        seen = known[np.minimum(place, len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), bool)

        again = np.ones(len(text), dtype=bool)
        again[~real] = False
        again[earliest[~seen]] = False
        known = np.sort(np.concatenate([known, hashes[~seen]]))
        for begin, end in zip(np.concatenate([[0], ends[:-1]]), ends):
            repeated.append(np.nonzero(again[begin:end])[0])
        first = last
    return repeated


def _compare_passages(window: int):
    def repeats(table: pa.Table) -> pa.Table:
        rows = table.select(["doc_order", "tie", "start"]).to_pandas()
        rows = rows.sort_values(["doc_order", "tie", "start"])
        passages = table["passage"].combine_chunks()
        found = repeated_windows([passages[i].as_py() for i in rows.index], window)
        spans = []
        for doc, tie, start, offsets in zip(rows["doc_order"], rows["tie"], rows["start"], found):
            if len(offsets):
                gaps = np.nonzero(np.diff(offsets) > window)[0]
                firsts, lasts = offsets[np.concatenate([[0], gaps + 1])], offsets[np.concatenate([gaps, [-1]])]
                spans += [(doc, tie, start + a, start + b + window) for a, b in zip(firsts.tolist(), lasts.tolist())]
        columns = list(zip(*spans)) or [[], [], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["doc_order", "tie", "start", "end"])

    return repeats


def _one_row_per_text(texts: DataFrame) -> DataFrame:
    """``texts`` with rows that share ``doc_order`` and ``tie`` reduced to one; the others are not moved."""
    name = ["doc_order", "tie"]
    repeated = texts.groupBy(*name).agg(F.count("*").alias("n")).where("n > 1").select(*name).checkpoint()
    n = repeated.count()
    if not n:
        return texts
    repeated = F.broadcast(repeated) if n <= MOST_SENT_NAMES else repeated
    once = texts.join(repeated, name, "left_semi").groupBy(*name).agg(F.first("octets").alias("octets"))
    return texts.join(repeated, name, "left_anti").unionByName(once)


def _meeting_passages(texts: DataFrame, window: int, split_above: int) -> DataFrame:
    """Spans of copied passages, and those of passages to be compared, which have an ``anchor``."""
    tally = texts.mapInArrow(_tally_parts(window), "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
    tally = tally.toPandas()
    total = int(tally["n"].sum())
    frequent = tally["part"][tally["n"] > max(split_above, 4 * total // TALLIES)].to_numpy()
    passages = texts.mapInArrow(_passage_rows(window, frequent), PASSAGES)
    task = F.pmod("anchor", F.lit(total // PASSAGES_PER_TASK + 1)).alias("task")
    met = checkpoint_and_release(lambda: passages.groupBy(task).applyInArrow(_count_copies_once(window), SPANS))
    if not len(frequent):
        return met
    windows = texts.mapInArrow(_window_rows(window, frequent), WINDOWS)
    return met.unionByName(checkpoint_and_release(lambda: _later_copies(windows, window)))


def _later_copies(windows: DataFrame, window: int) -> DataFrame:
    """Spans of all windows but the first of each content."""
    place = F.struct("doc_order", "tie", "start")
    first = windows.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first, "content").where(place != F.col("first"))
    return later.select("doc_order", "tie", "start", (F.col("start") + window).alias("end"), F.lit(None).cast("long").alias("anchor"))


def repeated_spans(texts: DataFrame, window: int = WINDOW, split_above: int = FREQUENT) -> DataFrame:
    """``texts(doc_order, tie, octets)`` to the byte spans ``(doc_order, tie, start, end)`` that repeat earlier ones.

    Texts are ordered by ``doc_order`` and ``tie``, which together name a text;
    rows that share both count once. Spans of one text may touch or overlap.
    """
    if window < 2 * ANCHOR:
        raise ValueError(f"windows must have {2 * ANCHOR} bytes or more")
    checkpoint_root(texts.sparkSession)
    texts = _one_row_per_text(texts)
    met = _meeting_passages(texts, window, split_above)
    copies = met.where(F.col("anchor").isNull()).drop("anchor")
    further = met.where(F.col("anchor").isNotNull())
    tasks = (further.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0) // TASK_BYTES + 1
    size = (F.col("end") - F.col("start")).cast("int")
    passages = further.join(texts, ["doc_order", "tie"]).select(
        F.pmod("anchor", F.lit(tasks)).alias("task"), "doc_order", "tie", "start",
        F.substring("octets", F.col("start").cast("int") + 1, size).alias("passage"),
    )
    schema = "doc_order long, tie long, start long, end long"
    return checkpoint_and_release(
        lambda: copies.unionByName(passages.groupBy("task").applyInArrow(_compare_passages(window), schema))
    )


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Touching and overlapping spans as maximal ones, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _cut(octets: Column, spans: Column, whole_characters: bool) -> Column:
    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, found):
            if own is None:
                rows.append((None, 0, 0))
                continue
            merged = merge_spans([(s["start"], s["end"]) for s in own])
            if whole_characters:
                merged = [(a, b) for a, b in (_whole(text, *s) for s in merged) if a < b]
            edges = [0, *(x for s in merged for x in s), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(text) - len(kept), len(merged)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return cut(F.when(spans.isNotNull(), octets), spans)


def _whole(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a span that holds whole UTF-8 characters."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def remove_repeats(docs: DataFrame, window: int = WINDOW, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` added, one row per document.

    Removes each byte of the UTF-8 ``text`` that a string of ``window`` bytes
    covers which also starts earlier: in a document with a smaller ``doc_id``, or
    earlier in the same one. Matches never cross documents, and strings are judged
    on the input, not on what is left of it. With ``whole_characters`` a span gives
    up cut characters at its ends, so that ``kept`` stays valid UTF-8.

    Null texts count as empty. Rows without an id come after all others. Rows
    that share an id but not their text are ordered by a hash of it; fully
    repeated rows count as one text and keep the same bytes. Columns of ``docs``
    with the added names are replaced.
    """
    octets = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    named = docs.withColumns({
        "_order": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)),
        "_tie": F.xxhash64("text"),
    })
    texts = named.select(F.col("_order").alias("doc_order"), F.col("_tie").alias("tie"), octets.alias("octets"))
    spans = repeated_spans(texts, window).groupBy("doc_order", "tie").agg(
        F.collect_list(F.struct("start", "end")).alias("_spans")
    )
    own = spans.select(F.col("doc_order").alias("_span_order"), F.col("tie").alias("_span_tie"), "_spans")
    same = (F.col("_order") == F.col("_span_order")) & (F.col("_tie") == F.col("_span_tie"))
    cut = named.join(own, same, "left").withColumn("_cut", _cut(octets, F.col("_spans"), whole_characters))
    return cut.withColumns({
        "kept": F.coalesce("_cut.kept", octets), "n_bytes": F.octet_length(octets).cast("long"),
        "n_removed": F.col("_cut.n_removed"), "n_spans": F.col("_cut.n_spans"),
    }).drop("_order", "_tie", "_span_order", "_span_tie", "_spans", "_cut")

"""Remove text that repeats earlier text, with a logarithmic family of suffix arrays.

A byte goes when it lies in a string of ``length`` bytes that also starts earlier. So what counts of a
suffix is its first ``length`` bytes, its window. Windows are put in order by a fingerprint of those
bytes; a second fingerprint tells apart windows that share the first. Each new batch of windows gets such a sorted suffix array, which is scanned against the arrays
of all levels so far; windows not met before form a new level, and levels of like size are merged.

To spread the work, windows are grouped by an anchor: the least hash of the byte strings inside. Equal
windows have equal anchors, and neighbouring windows mostly share one. Only runs of windows whose
anchor occurs more than once in the corpus are sent on, each distinct run once for a chunk of
documents; every other window is surely new. Runs with a very common anchor are sent window by window,
as the window's fingerprints alone, so that no group grows with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import stored, text_bytes
from strata.session import new_location
from strata.sources.tables import read_table

LENGTH = 100
GRAM = 32  # bytes that an anchor is hashed from
CHUNK_BYTES = 4 << 20
COMMON = 1 << 17  # occurrences beyond which an anchor's windows are sent one by one: some 20 MB of runs
BYTE_HASHES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def fingerprints(data: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit polynomial hash of every string of ``length`` bytes in ``data``, from hashes of doubling lengths."""
    part, size, whole, done = BYTE_HASHES[data], 1, None, 0
    while True:
        if length & size:  # append this part to what the shorter ones cover
            at = part[done : len(data) - size + 1]
            whole = part if whole is None else whole[: len(at)] * np.uint64(pow(base, size, 1 << 64)) + at
            done += size
        if done == length:
            return whole
        part = part[:-size] * np.uint64(pow(base, size, 1 << 64)) + part[size:]
        size *= 2


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = best(values[:-step], values[step:])
        span += step
    return values


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` bytes the least mixed hash of the ``GRAM``-byte strings in it; and the
    anchors that occur again so soon that one run of windows holds both, where a text repeats itself at once."""
    gram = min(GRAM, length)
    width = length - gram + 1
    hashes = fingerprints(data, gram)
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    again = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (np.diff(chosen) <= width)
    return least, np.unique(hashes[chosen[1:]][again])


class SuffixLevels:
    """Sorted arrays of window fingerprints, with the second ones beside them, whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, windows: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """Index a batch of windows by their two fingerprints; returns the places of those that equal no earlier one."""
        order = np.lexsort((checks, windows))
        batch, second = windows[order], checks[order]
        fresh = np.ones(len(batch), bool)
        fresh[1:] = (batch[1:] != batch[:-1]) | (second[1:] != second[:-1])
        order, batch, second = order[fresh], batch[fresh], second[fresh]
        new = np.ones(len(batch), bool)
        for level, level_checks in self.levels:
            at = np.minimum(np.searchsorted(level, batch), len(level) - 1)
            new &= (level[at] != batch) | (level_checks[at] != second)
        if new.any():
            self.levels.append((batch[new], second[new]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            marks, checks = (np.concatenate(x) for x in zip(self.levels.pop(), self.levels.pop(), strict=True))
            merged = np.argsort(marks, kind="stable")
            self.levels.append((marks[merged], checks[merged]))
        return np.sort(order[new])


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of consecutive numbers in a sorted array."""
    cut = np.flatnonzero(np.diff(places) != 1) + 1
    return places[np.concatenate([[0], cut])], places[np.concatenate([cut - 1, [len(places) - 1]])] + 1


def _chunks(docs: DataFrame, length: int) -> DataFrame:
    """Documents in chunks of some megabytes, with the runs of windows that share an anchor.

    The table is bucketed by chunk, so that later joins leave the texts where they are.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, made, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc in zip(batch["doc_id"].astype("Int64"), batch["data"], strict=True):
                held.append(doc)
                size += len(doc[1])
                if size >= CHUNK_BYTES:
                    yield chunk(task << 32 | made, held)
                    made, held, size = made + 1, [], 0
        if held:
            yield chunk(task << 32 | made, held)

    def chunk(number: int, held: list[tuple]) -> pd.DataFrame:
        held.sort(key=lambda d: (d[0] is pd.NA, 0 if d[0] is pd.NA else d[0]))
        data = b"".join(d for _, d in held)
        ends = np.cumsum([len(d) for _, d in held])
        starts, keys, inner = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        if len(data) >= length:
            anchor, inner = anchors(np.frombuffer(data, np.uint8), length)
            inside = np.ones(len(anchor), bool)
            for end in ends[:-1].tolist():  # windows that cross documents
                inside[max(0, end - length + 1) : end] = False
            new = inside.copy()
            new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
            starts = np.flatnonzero(new)
            keys = anchor[starts]
        return pd.DataFrame({"chunk": [number], "ids": [[None if i is pd.NA else int(i) for i, _ in held]], "ends": [ends.astype(np.int64).tobytes()],
                             "data": [data], "starts": [starts.astype(np.int32).tobytes()], "anchors": [keys.tobytes()], "inner": [inner.tobytes()]})

    spark, name = docs.sparkSession, f"text_chunks_{uuid.uuid4().hex}"
    (docs.select("doc_id", text_bytes().alias("data"))
     .mapInPandas(pack, "chunk long, ids array<long>, ends binary, data binary, starts binary, anchors binary, inner binary")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk").option("compression", "zstd")
     .option("path", new_location(spark, "text_chunks")).saveAsTable(name))
    return spark.table(name)


def _repeated_anchors(chunks: DataFrame) -> DataFrame:
    """For each chunk, its anchors that occur more than once in the corpus, and whether they are common."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for chunk, keys in zip(b["chunk"], b["anchors"] + b["inner"], strict=True):
                key, times = np.unique(np.frombuffer(keys, np.int64), return_counts=True)
                yield pd.DataFrame({"anchor": key, "chunk": chunk, "times": times.astype(np.int32)})

    every = chunks.select("chunk", "anchors", "inner").mapInPandas(count, "anchor long, chunk long, times int")
    total = F.sum("times").over(Window.partitionBy("anchor"))  # a row for each chunk at most
    return stored(every.withColumn("total", total).filter("total > 1").groupBy("chunk")
                  .agg(F.collect_list("anchor").alias("repeated"), F.collect_list(F.col("total") > COMMON).alias("common")), "repeated_anchors")


def _candidates(row, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last+1 window of each run in a chunk whose anchor is repeated, and whether the anchor is common."""
    starts, keys = np.frombuffer(row.starts, np.int32).astype(np.int64), np.frombuffer(row.anchors, np.int64)
    ends = np.frombuffer(row.ends, np.int64)
    last = ends[np.searchsorted(ends, starts, side="right")] - length + 1  # windows end with their document
    stops = np.minimum(np.append(starts[1:], last[-1:]), last)
    order = np.argsort(repeated := np.asarray(row.repeated, np.int64))
    at = np.minimum(np.searchsorted(repeated, keys, sorter=order), len(order) - 1)
    found = repeated[order[at]] == keys
    return starts[found], stops[found], np.asarray(row.common, bool)[order[at]][found]


def without_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte of a text that a string of ``length`` bytes covers which also starts earlier.

    Earlier is in a document with a smaller doc_id, or before in the same document. Rows that share an id
    come in any fixed order, and null ids last. Returns one row for each document: ``doc_id``, ``n_bytes``,
    ``removed`` (array of (start, end) in bytes) and ``kept`` (the bytes left). A null text is empty.
    """
    chunks = _chunks(docs, length)
    repeated = _repeated_anchors(chunks)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples():
                data, ends, ids = bytes(row.data), np.frombuffer(row.ends, np.int64), row.ids
                starts, stops, common = _candidates(row, length)

                def sent(places: np.ndarray, keys: np.ndarray, checks: np.ndarray | int, texts: list[bytes] | None) -> pd.DataFrame:
                    owner = [ids[i] for i in np.searchsorted(ends, places, side="right")]
                    return pd.DataFrame({"key": keys, "doc_id": pd.array(owner, "Int64"), "chunk": row.chunk, "at": places,
                                         "check": checks, "text": texts})

                seen: dict[bytes, int] = {}
                for start, stop in zip(starts[~common].tolist(), stops[~common].tolist(), strict=True):
                    seen.setdefault(data[start : stop + length - 1], start)
                if seen:
                    places = np.array([*seen.values()])
                    keys = np.frombuffer(row.anchors, np.int64)[np.searchsorted(np.frombuffer(row.starts, np.int32), places, side="right") - 1]
                    yield sent(places, keys, 0, [*seen])
                if common.any():
                    places = np.concatenate([np.arange(*x) for x in zip(starts[common], stops[common], strict=True)])
                    marks, checks = (fingerprints(np.frombuffer(data, np.uint8), length, base)[places] for base in BASES)
                    new = SuffixLevels().add(marks, checks)
                    yield sent(places[new], marks[new].view(np.int64), checks[new].view(np.int64), None)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = SuffixLevels()
        for b in batches:
            texts = b["text"].where(b["text"].notna(), b"")
            size = texts.str.len().to_numpy(np.int64)
            begin = np.cumsum(size) - size
            single = size == 0  # a window known by its fingerprints
            count = np.where(single, 1, size - length + 1)
            row = np.repeat(np.arange(len(b)), count)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            data = np.frombuffer(b"".join(texts), np.uint8)
            windows = []
            for column, base in zip(("key", "check"), BASES, strict=True):
                marks = b[column].to_numpy(np.int64).view(np.uint64)[row]
                if len(data):
                    inside = ~single[row]
                    marks[inside] = fingerprints(data, length, base)[(begin[row] + within)[inside]]
                windows.append(marks)
            new = index.add(*windows)
            if len(new):
                apart = new + row[new]  # leaves a gap between rows
                start, stop = _runs(apart)
                own = row[new][np.searchsorted(apart, start)]
                at = b["at"].to_numpy()[own] + within[start - own]
                yield pd.DataFrame({"chunk": b["chunk"].to_numpy()[own], "start": at, "stop": at + stop - start})

    sent = chunks.join(repeated, "chunk").select("chunk", "ids", "ends", "data", "starts", "anchors", "repeated", "common").mapInPandas(
        send, "key long, doc_id long, chunk long, at long, check long, text binary")
    in_order = sent.repartition(parts, "key").sortWithinPartitions(F.asc_nulls_last("doc_id"), "chunk", "at")
    firsts = stored(in_order.mapInPandas(first, "chunk long, start long, stop long").groupBy("chunk")
                    .agg(F.collect_list("start").alias("new_from"), F.collect_list("stop").alias("new_to")), "first_windows")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples():
                data, ends = np.frombuffer(row.data, np.uint8), np.frombuffer(row.ends, np.int64)
                old = np.zeros(len(data) + 1, np.int32)  # changes of the number of windows, then of covering windows
                if row.repeated is not None:
                    start, stop, _ = _candidates(row, length)
                    for places, by in ((start, 1), (stop, -1), (row.new_from, -1), (row.new_to, 1)):
                        if places is not None:
                            np.add.at(old, np.asarray(places, np.int64), by)
                    repeats = np.flatnonzero(np.cumsum(old) > 0)
                    old[:] = 0
                    old[repeats] += 1
                    np.add.at(old, repeats + length, -1)
                gone = np.cumsum(old[:-1]) > 0
                kept, spans, begin = [], [], 0
                for end in ends.tolist():
                    own = gone[begin:end]
                    places = np.flatnonzero(own)
                    spans.append(list(zip(*(x.tolist() for x in _runs(places)), strict=True)) if len(places) else [])
                    kept.append(data[begin:end][~own].tobytes())
                    begin = end
                yield pd.DataFrame({"doc_id": pd.array(list(row.ids), "Int64"), "n_bytes": np.diff(ends, prepend=0), "removed": spans, "kept": kept})

    return (chunks.join(repeated, "chunk", "left").join(firsts, "chunk", "left")
            .select("chunk", "ids", "ends", "data", "starts", "anchors", "repeated", "common", "new_from", "new_to")
            .mapInPandas(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))


def repeated_text_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with how much of it repeats earlier text, and a digest of the rest."""
    found = without_repeated_text(read_table(spark, tables, "documents", ["doc_id", "text"]))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

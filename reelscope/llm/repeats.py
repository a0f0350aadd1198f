"""Removal of long passages that repeat anywhere in the corpus, over a logarithmic family of suffix arrays.

A byte is removed when it lies in a string of ``length`` bytes that also starts
somewhere else, in another document or the same one.

Not every suffix is indexed.  Each window of ``length`` bytes has an anchor, the
place in it whose next ``ANCHOR_BYTES`` bytes hash lowest; equal windows have
equal anchors, and neighbouring windows mostly share one.  The suffixes that
start at anchors, about one in forty, are what the arrays hold.  An entry is the
place of such a suffix with the stretch of windows around it.  Entries lie in
the order of hashed bytes, first of the anchor, then of the whole stretch, which
puts equal passages side by side.

A new batch of documents is merged with the stored arrays of as many batches,
as carrying does in binary counting, so an entry is rewritten only
logarithmically often.  The pass that merges arrays also compares each entry
with its neighbours: next to an equal stretch, it repeats; next to another
stretch with the same anchor, parts of it may.  Arrays that stay apart are
scanned together in the same way at the end.

Those parts are then cut smaller and compared likewise, down to single windows.
Order alone decides which task holds an entry, so a passage in a third of all
documents spreads over as many tasks as its entries fill.

Defined results for odd input: null text is empty; a text shorter than
``length`` keeps everything; rows repeated with the same id and text repeat
each other; texts are handled whole, as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelscope.llm.columns import discard, stored
from reelscope.llm.hashing import PrefixHash, mix, to_bytes
from reelscope.session import fresh_dir

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
PIECE_WINDOWS = (16, 1)
BATCHES = 2
_PLACE_BITS = np.uint64(32)
_PLACE_MASK = np.uint64((1 << 32) - 1)


def window_anchors(sums: PrefixHash, length: int) -> np.ndarray:
    """For every window of ``length`` bytes, the place of its anchor (leftmost of the lowest hash)."""
    hashes = mix(sums.windows(ANCHOR_BYTES))
    least = (hashes & ~_PLACE_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span, wanted = 1, length - ANCHOR_BYTES + 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = wanted - span
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    return (least & _PLACE_MASK).astype(np.int64)


def cut_pieces(sums: PrefixHash, start: np.ndarray, width: np.ndarray, lead: np.ndarray, windows: int,
               length: int) -> tuple[np.ndarray, ...]:
    """Cut runs of windows at every ``windows``-th place before their anchor.

    ``lead`` is the way from a run's first window to its anchor.  Returns the
    run each piece is from, with ``core, whole, start, width, lead`` of the piece.
    """
    first, last = lead // windows, (lead - width + 1) // windows
    count = first - last + 1
    run = np.repeat(np.arange(len(start)), count)
    cell = first[run] - (np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count))
    own_lead = np.minimum(lead[run], cell * windows + windows - 1)
    own_width = own_lead - np.maximum((lead - width + 1)[run], cell * windows) + 1
    own_start = (start + lead)[run] - own_lead
    from_here = (start + lead)[run] - cell * windows
    core = mix(sums.spans(from_here, from_here - windows + 1 + length) + mix(cell.astype(np.uint64)))
    whole = mix(sums.spans(own_start, own_start + own_width - 1 + length) + mix((own_lead << 20 | own_width).astype(np.uint64)))
    return run, core.view(np.int64), whole.view(np.int64), own_start, own_width, own_lead


def anchored_runs(text: str | None, length: int) -> tuple[np.ndarray, ...]:
    """``core, whole, start, width, lead`` of the runs of windows that share an anchor; the core is the anchor's bytes."""
    data = to_bytes(text)
    if len(data) < length:
        return (np.zeros(0, dtype=np.int64),) * 5
    sums = PrefixHash(data)
    places = window_anchors(sums, length)
    start = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
    width = np.diff(np.append(start, len(places)))
    place = places[start]
    core = mix(sums.spans(place, place + ANCHOR_BYTES))
    whole = mix(sums.spans(start, start + width - 1 + length) + mix((place - start << 20 | width).astype(np.uint64)))
    return core.view(np.int64), whole.view(np.int64), start, width, place - start


PIECE_COLUMNS = "core bigint, whole bigint, start int, width int, lead int"
_PIECE_TYPES = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())


def _piece_batch(own: pa.RecordBatch, columns: list[np.ndarray]) -> pa.RecordBatch:
    arrays = [pa.array(c, kind) for c, kind in zip(columns, _PIECE_TYPES)]
    return pa.RecordBatch.from_arrays([*own.columns, *arrays], names=[*own.schema.names, "core", "whole", "start", "width", "lead"])


def run_table(docs: DataFrame, length: int) -> DataFrame:
    """Anchored runs of all documents."""
    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column("text").to_pylist()
            for first in range(0, len(texts), 500):
                found = [anchored_runs(text, length) for text in texts[first : first + 500]]
                rows = np.repeat(np.arange(first, first + len(found)), [len(f[0]) for f in found])
                own = part.select(["doc_id", "text_key"]).take(pa.array(rows))
                yield _piece_batch(own, [np.concatenate(c) for c in zip(*found)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        work, f"doc_id {kind}, text_key bigint, {PIECE_COLUMNS}")


def mark_batch(entries: pa.RecordBatch, before: tuple | None, after: tuple | None) -> pa.RecordBatch:
    """Add ``repeated``, ``border`` and ``edge``; ``before`` and ``after`` are the neighbours' ``(core, whole)``."""
    near = [np.concatenate([[before[i] if before else 0], entries.column(name).to_numpy(), [after[i] if after else 0]])
            for i, name in enumerate(("core", "whole"))]
    same_core, same_whole = (column[1:] == column[:-1] for column in near)
    same_core[0] &= before is not None
    same_core[-1] &= after is not None
    equal, differs = same_core & same_whole, same_core & ~same_whole
    edge = np.zeros(entries.num_rows, dtype=bool)
    edge[0], edge[-1] = before is None, after is None or (len(edge) == 1 and before is None)
    marks = (equal[1:] | equal[:-1], differs[1:] | differs[:-1], edge)
    return pa.RecordBatch.from_arrays([*entries.columns, *map(pa.array, marks)],
                                      names=[*entries.schema.names, "repeated", "border", "edge"])


def compare_neighbours(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark ordered entries; each batch waits for the first entry of the next one."""
    before = waiting = None
    for part in chain((p for p in parts if p.num_rows), [None]):
        if waiting is not None:
            kind = lambda batch, row: tuple(batch.column(name)[row].as_py() for name in ("core", "whole"))
            yield mark_batch(waiting, before, kind(part, 0) if part else None)
            before = kind(waiting, waiting.num_rows - 1)
        waiting = part


def merge_scan(arrays: list[DataFrame]) -> DataFrame:
    """All entries in order, with marks from comparing neighbours.

    ``repeated``: another entry has the same stretch of bytes.  ``border``: the
    entry lies next to a different stretch with the same core; every stretch
    that shares its core has such an entry.  ``edge``: first or last of its
    task, so that one neighbour is still to be compared (``matches``).
    """
    entries = reduce(DataFrame.union, arrays)
    order = ["core", "whole", "text_key", "start", "doc_id"]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entries.schema)
    return entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare_neighbours, f"{types}, repeated boolean, border boolean, edge boolean")


def matches(scanned: DataFrame) -> DataFrame:
    """The repeated and border entries of a stored scan, those between two tasks included."""
    core, kind = Window.partitionBy("core"), Window.partitionBy("core", "whole")
    # At most two entries a task.
    edges = scanned.where("edge").withColumns({
        "repeated": F.col("repeated") | (F.count(F.lit(1)).over(kind) > 1),
        "border": F.col("border") | (F.min("whole").over(core) < F.max("whole").over(core))})
    return scanned.where("not edge").union(edges).where("repeated or border").drop("edge")


class SuffixArrayFamily:
    """Ordered arrays of anchored suffixes in the shared folder, merged geometrically."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = fresh_dir(spark, "suffix-arrays")
        self.levels: list[tuple[int, str, DataFrame]] = []
        self.written = 0

    def _store(self, arrays: list[DataFrame]) -> tuple[str, DataFrame]:
        self.written += 1
        path = f"{self.folder}/array-{self.written}"
        return path, stored(merge_scan(arrays), path)

    def add(self, batch: DataFrame) -> None:
        """Index a batch of runs together with the levels of its size."""
        size, merged = 1, []
        while self.levels and self.levels[-1][0] == size:
            merged.append(self.levels.pop())
            size *= 2
        path, array = self._store([batch, *[level.select(batch.columns) for *_, level in merged]])
        for _, old, _ in merged:
            discard(self.spark, old)
        self.levels.append((size, path, array))

    def matches(self) -> DataFrame:
        """Entries that repeat, or may in part, over all levels."""
        arrays = [level for *_, level in self.levels]
        if len(arrays) > 1:
            arrays = [self._store([a.drop("repeated", "border", "edge") for a in arrays])[1]]
        return matches(arrays[0])


def same_text() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))


def smaller_pieces(docs: DataFrame, pieces: DataFrame, windows: int, length: int) -> DataFrame:
    """Pieces cut from larger ones, with their ``lone`` mark."""
    per_text = pieces.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "width", "lead", "lone")).alias("pieces"))

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row, (text, own) in enumerate(zip(part.column("text").to_pylist(), part.column("pieces").to_pylist())):
                given = [np.array([p[name] for p in own], dtype=np.int64) for name in ("start", "width", "lead")]
                run, *columns = cut_pieces(PrefixHash(to_bytes(text)), *given, windows, length)
                keys = part.select(["doc_id", "text_key"]).take(pa.array(np.full(len(run), row)))
                lone = np.array([p["lone"] for p in own])[run]
                yield _piece_batch(keys.append_column("lone", pa.array(lone)), columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").join(
        per_text.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}), same_text()).dropDuplicates(["doc_id", "text_key"])
    return wanted.select("doc_id", "text_key", "text", "pieces").mapInArrow(work, f"doc_id {kind}, text_key bigint, lone boolean, {PIECE_COLUMNS}")


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int = REPEAT_BYTES, batches: int = BATCHES) -> DataFrame:
    """``(doc_id, text_key, spans)``: ranges ``(start, end)`` of bytes, possibly overlapping, that repeat elsewhere."""
    folder = fresh_dir(spark, "repeats")
    family = SuffixArrayFamily(spark)
    for batch in range(batches):
        own = docs.where(F.pmod(F.xxhash64("text"), F.lit(batches)) == batch)
        family.add(stored(run_table(own, length), f"{folder}/runs-{batch}"))
        discard(spark, f"{folder}/runs-{batch}")
    found = stored(family.matches().withColumn("lone", F.lit(True)), f"{folder}/found")
    discard(spark, family.folder)
    spans = []
    for windows in (*PIECE_WINDOWS, None):
        spans.append(found.where("lone and repeated").select(
            "doc_id", "text_key", "start", (F.col("start") + F.col("width") - 1 + length).alias("end")))
        if windows is None:
            break
        # Stretches that repeat as a whole are settled; from here on they only serve to find their like.
        unsettled = found.where("border").withColumn("lone", F.expr("lone and not repeated"))
        pieces = stored(smaller_pieces(docs, unsettled, windows, length), f"{folder}/pieces-{windows}")
        found = matches(stored(merge_scan([pieces]), f"{folder}/ordered-{windows}"))
        discard(spark, f"{folder}/pieces-{windows}")
    return reduce(DataFrame.union, spans).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = REPEAT_BYTES, batches: int = BATCHES) -> DataFrame:
    """``doc_id, kept`` (remaining bytes), ``n_bytes, removed`` (array of maximal byte ranges) per document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            kept, sizes, removed = [], [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                data = to_bytes(text).tobytes()
                runs = merge_spans(spans or [])
                edges = [0, *[edge for run in runs for edge in run], len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "kept", "n_bytes", "removed"])

    spans = repeated_spans(spark, docs, length, batches).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").join(spans, same_text(), "left")
    return found.select("doc_id", "text", "spans").mapInArrow(
        work, f"doc_id {kind}, kept binary, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>")

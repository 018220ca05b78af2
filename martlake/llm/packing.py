"""Packing of tokenised documents into sequences of fixed capacity.

Only the number of pieces of each exact length is needed to plan the sequences,
so the plan covers any number of documents with a table no larger than the
capacity allows.  Pieces above a third of the capacity are matched greedily, at
most two to a sequence; smaller pieces then go to the fullest sequence that
still has room for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.ranking import place_in_group
from martlake.llm.storage import stored
from martlake.llm.tokens import encoder, tokenizer_json
from martlake.sources.tables import read_source

CAPACITY = 2048
SEPARATOR_ID = 0


class _Layouts:
    """Sequences planned so far; equal ones are kept as one layout with a count."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def add(self, count: int, lengths: tuple[int, ...]) -> int:
        room = self.capacity - sum(lengths)
        self.by_room.setdefault(room, []).append((count, lengths))
        return room


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """Plan sequences for ``counts`` pieces of each length (1 to ``capacity``).

    Returns layouts: how many sequences hold pieces of these lengths.
    """
    left = {length: n for length, n in counts.items() if n}
    layouts = _Layouts(capacity)
    large = sorted(length for length in left if 3 * length > capacity)
    while large:  # the largest with the largest that fits beside it
        first = large.pop()
        while left.get(first):
            fits = [x for x in large if x + first <= capacity]
            mate = first if 2 * first <= capacity and left[first] > 1 else fits[-1] if fits else None
            if mate is None:
                n, lengths = left[first], (first,)
            elif mate == first:
                n, lengths = left[first] // 2, (first, first)
            else:
                n, lengths = min(left[first], left[mate]), (first, mate)
                left[mate] -= n
                if not left[mate]:
                    large.remove(mate)
            left[first] -= n * (1 + (mate == first))
            layouts.add(n, lengths)
    rooms = [r for r in layouts.by_room if r]
    heapify(rooms)
    for length in sorted((x for x in left if left[x] and 3 * x <= capacity), reverse=True):
        n, passed = left[length], []
        while n:
            while rooms and (rooms[0] < length or not layouts.by_room.get(rooms[0])):
                room = heappop(rooms)
                if layouts.by_room.get(room):
                    passed.append(room)  # too full for this length, perhaps not for a shorter one
            if not rooms:
                layouts.add(-(-n // (capacity // length)), ())
                heappush(rooms, capacity)
            room = rooms[0]
            count, lengths = layouts.by_room[room].pop()
            each = min(room // length, n)
            used = min(count, n // each)
            if used < count:
                layouts.by_room[room].append((count - used, lengths))
            n -= used * each
            new_room = layouts.add(used, lengths + (length,) * each)
            if new_room:
                heappush(rooms, new_room)
        for room in passed:
            heappush(rooms, room)
    return [layout for same in layouts.by_room.values() for layout in same if layout[1]]


def _slots(layouts: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first place, places, sequence, offset)."""
    slots, placed, sequence = [], {}, 0
    for count, lengths in layouts:
        offset = 0
        for length in lengths:
            start = placed.get(length, 0)
            slots.append((length, start, start + count, sequence, offset))
            placed[length] = start + count
            offset += length
        sequence += count
    return slots


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY,
                 separator_id: int = SEPARATOR_ID, with_ids: bool = False) -> DataFrame:
    """Tokenise ``text`` and cut it to pieces of at most ``capacity`` ids.

    Every text ends with ``separator_id``.  The other columns of ``docs`` are
    kept; ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, the
    ids themselves are added.
    """
    others = [c for c in docs.columns if c != "text"]
    schema = (docs.select(*others).schema.add("piece", "integer").add("start", "long")
              .add("length", "long").add("ids_crc32", "long"))
    fields = ["piece", "start", "length", "ids_crc32"]
    if with_ids:
        from pyspark.sql.types import ArrayType, IntegerType
        schema, fields = schema.add("ids", ArrayType(IntegerType())), [*fields, "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for whole in batches:
            for batch, ids, offsets in encode(whole):
                rows, cells = [], []
                for row in range(batch.num_rows):
                    own = np.append(ids[offsets[row]:offsets[row + 1]], np.uint32(separator_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        rows.append(row)
                        cells.append((piece, start, len(part), crc32(part), *([part.astype(np.int32)] if with_ids else [])))
                kept = batch.select(others).take(pa.array(rows, pa.int64()))
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                added = [pa.array(list(values), kind) for values, kind in zip(zip(*cells), kinds)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *added], [*others, *fields])

    return docs.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                   separator_id: int = SEPARATOR_ID, with_ids: bool = False) -> DataFrame:
    """Pack all rows of (doc_id, text) into few sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (place in its
    document), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (place in
    the sequence), with ``ids`` on request.  A NULL or empty text is one
    separator.  Repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_json(tokenizer_path), capacity, separator_id, with_ids)
    pieces = stored(pieces, "token-pieces")
    # At most ``capacity`` different lengths reach the driver, and the plan has a
    # few rows for each, so it is broadcast whatever the number of documents.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        _slots(plan_sequences(counts, capacity)),
        "slot_length long, first_place long, end_place long, first_sequence long, offset long")
    placed = place_in_group(pieces.withColumn("draw", F.xxhash64("doc_id", "piece", "ids_crc32")), ["length"], "draw", "place")
    inside = ((F.col("length") == F.col("slot_length")) & (F.col("place") >= F.col("first_place"))
              & (F.col("place") < F.col("end_place")))
    return placed.join(F.broadcast(slots), inside).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.col("place") - F.col("first_place")).alias("sequence_id"),
        "offset", *(["ids"] if with_ids else []))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    return pack_documents(read_source(spark, source_dir, "documents"))

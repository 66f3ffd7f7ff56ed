"""Pack token pieces into as few fixed-length sequences as possible.

Pieces of one length are interchangeable, so the packing is found on the table
of lengths and counts, which has at most ``capacity`` rows whatever the corpus
holds.  Best fit gives the incumbent.  Bin completion then tries to beat it:
around the largest piece left it lists the fillings that no other filling
dominates, follows each of them, and gives up a branch once its waste alone
rules out a better result.  Spark then numbers the pieces of
each length and deals them to the planned places.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.llm.order import numbered
from almacen.llm.store import kept
from almacen.llm.word_ids import WordEncoder

CAPACITY = 4096
#: Search steps of bin completion before the incumbent stands; nothing else ends the search early.
STEPS = 300_000
#: Fillings listed at a time, so that those of little waste are followed first.
TOGETHER = 32

Filling = tuple[int, ...]


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of ``docs``: only documents over ``capacity`` ids are cut."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(vocabulary)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part, rows = batch.slice(i, 256), []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids = np.append(ids.astype("<u4"), np.uint32(end_id))
                    for k, start in enumerate(range(0, len(ids), capacity)):
                        piece = ids[start:start + capacity]
                        rows.append((doc_id, k, start, len(piece), zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """Best fit over decreasing lengths, many equal bins at a time."""
    open_bins: dict[int, Counter[Filling]] = {}
    room: list[int] = []

    def add(free: int, filling: Filling, n: int) -> None:
        if free not in open_bins:
            open_bins[free] = Counter()
            insort(room, free)
        open_bins[free][filling] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(room, length)
            if at == len(room):
                each = min(left, capacity // length)
                add(capacity - each * length, (length,) * each, left // each)
                left %= each
                continue
            free = room[at]
            filling, n = next(iter(open_bins[free].items()))
            each = min(left, free // length)
            n = min(n, left // each)
            open_bins[free][filling] -= n
            if not open_bins[free][filling]:
                del open_bins[free][filling]
            if not open_bins[free]:
                del open_bins[free]
                room.pop(at)
            add(free - each * length, filling + (length,) * each, n)
            left -= n * each
    return sum(open_bins.values(), Counter())


def fillings(counts: dict[int, int], capacity: int, most_waste: int, steps: Iterator[int]) -> Iterator[Filling]:
    """All undominated bins around the largest piece of ``counts`` that waste at most ``most_waste``.

    A filling is dominated if a longer unused piece could take the place of
    one of its pieces, or its empty room.  Lengths are taken in falling order;
    a branch ends once all pieces left could not fill it far enough.  Every
    branch costs one of ``steps``, and none are listed after the last.
    """
    lengths = sorted((x for x, n in counts.items() if n), reverse=True)
    largest = lengths[0]
    free = [counts[x] - (x == largest) for x in lengths]
    after = [*accumulate((x * n for x, n in zip(reversed(lengths), reversed(free))), initial=0)][::-1]
    rising = lengths[::-1]

    def dominated(filling: Filling, room: int) -> bool:
        used = Counter(filling)
        return any(used[y] < counts[y] for x in (0, *used)
                   for y in rising[bisect_right(rising, x):bisect_right(rising, x + room)])

    stack = [((largest,), capacity - largest, 0, 0)]
    for _ in steps:
        if not stack:
            return
        filling, room, at, taken = stack.pop()
        fits = len(rising) - bisect_right(rising, room)
        if fits > at:
            at, taken = fits, 0
        if at == len(lengths):
            if room <= most_waste and not (room and dominated(filling, room)):
                yield filling
            continue
        if room - after[at] + taken * lengths[at] > most_waste:
            continue
        stack.append((filling, room, at + 1, 0))
        if taken < free[at]:
            stack.append((filling + (lengths[at],), room - lengths[at], at, taken + 1))


def fewest_bins(counts: dict[int, int], capacity: int = CAPACITY, steps: int = STEPS) -> Counter[Filling]:
    """Fillings and how often each is used, holding every piece of ``counts``.

    The result has the fewest bins possible unless the search runs out of
    ``steps``; then it is the best one found, never worse than best fit.
    """
    total = sum(x * n for x, n in counts.items())
    best = best_fit(counts, capacity)
    least = max(math.ceil(total / capacity), sum(n for x, n in counts.items() if 2 * x > capacity))
    left, ticks = dict(counts), iter(range(steps))

    def spare(waste: int) -> int:
        """What may still be wasted in a packing with fewer bins than the best one."""
        return (sum(best.values()) - 1) * capacity - total - waste

    def moves(waste: int) -> Iterator[tuple[Filling, int]]:
        """Fillings to follow, those of little waste early, as often as they go and once."""
        found = fillings(left, capacity, spare(waste), ticks)
        while some := sorted(islice(found, TOGETHER), key=sum, reverse=True):
            for filling in some:
                most = min(left[x] // k for x, k in Counter(filling).items())
                if lost := capacity - sum(filling):
                    most = min(most, spare(waste) // lost)
                yield from ((filling, n) for n in sorted({most, 1}, reverse=True) if 0 < n <= most)

    def use(filling: Filling, n: int) -> None:
        for x in filling:
            left[x] -= n

    # What was packed up to here, the waste so far, and what to try next.
    path: list[tuple[Filling, int, int, Iterator]] = [((), 0, 0, moves(0))] if counts else []
    seen: dict[int, int] = {}
    for _ in ticks:
        if not path or sum(best.values()) <= least:
            break
        filling, n, waste, options = path[-1]
        move = next(options, None)
        if move is None:
            use(filling, -n)
            path.pop()
            continue
        filling, n = move
        waste += n * (capacity - sum(filling))
        if spare(waste) < 0:
            continue
        use(filling, n)
        state = hash(tuple(left.values()))
        if not any(left.values()):
            best = Counter()
            for used, times, *_ in [*path[1:], move]:
                best[used] += times
        elif seen.get(state, waste + 1) > waste:
            seen[state] = waste
            path.append((filling, n, waste, moves(waste)))
            continue
        use(filling, -n)
    return best


def planned_places(bins: Counter[Filling]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, low, high, first sequence, pieces of the length in a sequence, offset).

    Piece number r of a length, low <= r < high, goes to sequence
    ``first + (r - low) // each``, behind ``(r - low) % each`` of its like.
    """
    rows, taken, first = [], Counter(), 0
    for filling, n in sorted(bins.items(), reverse=True):
        offset = 0
        for length, each in sorted(Counter(filling).items(), reverse=True):
            rows.append((length, taken[length], taken[length] + n * each, first, each, offset))
            taken[length] += n * each
            offset += length * each
        first += n
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY, steps: int = STEPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, start, length, ...).

    Lengths lie from 1 to ``capacity``.  Ties between pieces of one length
    are settled by a hash, and repeated rows each get a place.  An empty
    table stays empty.
    """
    pieces = kept(pieces)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        planned_places(fewest_bins(counts, capacity, steps)) or [(0,) * 6],
        "_length long, _low long, _high long, _first long, _each long, _offset long")
    r, low = F.col("_r"), F.col("_low")
    return (numbered(pieces, "length", ["doc_id", "piece"], "_r")
            .join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (r >= low) & (r < F.col("_high")))
            .select(*pieces.columns,
                    (F.col("_first") + F.floor((r - low) / F.col("_each"))).cast("long").alias("sequence_id"),
                    (F.col("_offset") + F.pmod(r - low, F.col("_each")) * F.col("length")).cast("long").alias("offset")))

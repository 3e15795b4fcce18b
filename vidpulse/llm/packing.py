"""Pack documents into training sequences by bin completion."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.columns import Carried
from vidpulse.llm.running import part_of, part_totals, within_part
from vidpulse.llm.tokens import encoder, tokenizer_path
from vidpulse.session import materialize


@dataclass(frozen=True)
class Bins:
    """``times`` bins that all hold items of these sizes, largest first."""

    times: int
    sizes: tuple[int, ...]


class _Stock:
    """How many items of each size are left, and a bit for every such size."""

    def __init__(self, counts: Mapping[int, int]):
        self.left = {size: n for size, n in counts.items() if n > 0}
        self.mask = sum(1 << size for size in self.left)

    def add(self, size: int, n: int) -> None:
        now = self.left.get(size, 0) + n
        if now:
            self.left[size] = now
            self.mask |= 1 << size
        else:
            del self.left[size]
            self.mask ^= 1 << size


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Bins]:
    """Best-fit decreasing: every item goes to the fullest bin that has room, largest items first."""
    stock = _Stock({})
    alike: dict[int, list[tuple[int, tuple[int, ...]]]] = {}  # by room left: bins with equal contents

    def put(room: int, times: int, sizes: tuple[int, ...]) -> None:
        alike.setdefault(room, []).append((times, sizes))
        stock.add(room, times)

    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            fitting = stock.mask >> size
            if not fitting:
                whole = n // (capacity // size)
                if whole:
                    put(capacity - size * (capacity // size), whole, (size,) * (capacity // size))
                if rest := n - whole * (capacity // size):
                    put(capacity - size * rest, 1, (size,) * rest)
                break
            room = size + (fitting & -fitting).bit_length() - 1
            times, sizes = alike[room].pop()
            used = min(times, n)
            if times > used:
                alike[room].append((times - used, sizes))
            stock.add(room, -used)
            put(room - size, used, (*sizes, size))
            n -= used
    return [Bins(times, sizes) for groups in alike.values() for times, sizes in groups]


def _fillings(left: Mapping[int, int], room: int, slack: int) -> Iterator[tuple[int, tuple[int, ...]] | None]:
    """All undominated ways to fill ``room`` that waste at most ``slack``: (waste, sizes), least waste first.

    A filling is dominated if an item that is left fits into its waste, or if a
    larger one could take the place of one of its own. Subset sums tell which
    items can still fill the room exactly, so only those are tried. None stands
    for a dead end, so that the caller can count them.
    """
    sizes = sorted(size for size in left if size <= room)
    # Bit n of sums[i] tells whether the i smallest sizes can add up to n.
    sums, every = [1], (2 << room) - 1
    for size in sizes:
        mask, n, some = sums[-1], min(left[size], room // size), 1
        while n and mask != every:
            some = min(some, n)
            mask |= (mask << some * size) & every
            n, some = n - some, 2 * some
        sums.append(mask)

    def extend(room: int, below: int, waste: int, chosen: dict[int, int]) -> Iterator[tuple[int, ...] | None]:
        if not room:
            fits = any(left[size] > chosen.get(size, 0) for size in sizes[: bisect_right(sizes, waste)])
            yield None if fits else tuple(size for size, n in chosen.items() for _ in range(n))
            return
        for i in range(min(below, bisect_right(sizes, room)) - 1, -1, -1):
            if not sums[i + 1] >> room & 1:
                break
            size = sizes[i]
            if any(left[larger] > chosen.get(larger, 0) for larger in sizes[i + 1 : bisect_right(sizes, size + waste)]):
                yield None
                continue
            for n in range(min(left[size], room // size), 0, -1):
                if sums[i] >> (room - n * size) & 1:
                    yield from extend(room - n * size, i, waste, chosen | {size: n})

    for waste in range(min(slack, room) + 1):
        if any(left[size] > room // size for size in sizes[: bisect_right(sizes, waste)]):
            break  # one more of these always fits
        if sums[-1] >> (room - waste) & 1:
            yield from (None if filling is None else (waste, filling) for filling in extend(room - waste, len(sizes), waste, {}))


def bin_completion(counts: Mapping[int, int], capacity: int, nodes: int = 20_000) -> list[Bins]:
    """Pack items into as few bins as branch-and-bound over bin completions finds.

    ``counts`` holds the number of items of each size from 1 to ``capacity``.
    The best-fit solution is the first incumbent. Each step fills bins around
    the largest item left with an undominated filling, as many bins at a time
    as the stock allows, and a branch ends as soon as its waste rules out fewer
    bins than the incumbent. The search ends at the lower bound, total size
    over capacity, or after ``nodes`` steps, dead ends included, with the best
    solution so far.
    """
    total = sum(size * n for size, n in counts.items())
    best = best_fit(counts, capacity)
    fewest, least = sum(b.times for b in best), -(-total // capacity)
    stock = _Stock(counts)
    # One entry a level: what was done there, and what else could be.
    path: list[tuple[Bins, int, Iterator[Bins]]] = []
    wasted, used = 0, 0

    def choices() -> Iterator[Bins]:
        size = stock.mask.bit_length() - 1
        slack = (fewest - 1) * capacity - total - wasted
        if slack < 0:
            return
        left = {s: n - (s == size) for s, n in stock.left.items()}
        several = []
        for way in _fillings(left, capacity - size, slack):
            if way is None:
                yield Bins(0, ())
                continue
            waste, filling = way
            sizes = (size, *filling)
            times = min(stock.left[s] // sizes.count(s) for s in set(sizes))
            if waste:
                times = min(times, max(1, slack // waste))
            yield Bins(times, sizes)
            if times > 1:
                several.append(sizes)
        # A filling can also be due fewer times than it fits; the next step offers it again.
        yield from (Bins(1, sizes) for sizes in several)

    def take(bins: Bins, sign: int) -> None:
        nonlocal wasted, used
        for size in set(bins.sizes):
            stock.add(size, -sign * bins.times * bins.sizes.count(size))
        wasted += sign * bins.times * (capacity - sum(bins.sizes))
        used += sign * bins.times

    ways = choices() if stock.mask else iter(())
    while fewest > least and nodes > 0:
        nodes -= 1
        bins = next(ways, None)
        fits = bins is not None and bins.times and wasted + bins.times * (capacity - sum(bins.sizes)) <= (fewest - 1) * capacity - total
        if not fits:
            if bins is not None:
                continue
            if not path:
                break
            last, _, ways = path.pop()
            take(last, -1)
            continue
        take(bins, 1)
        path.append((bins, used, ways))
        if stock.mask:
            ways = choices()
        else:
            if used < fewest:
                best, fewest = [b for b, _, _ in path], used
            last, _, ways = path.pop()
            take(last, -1)
    return best


def _slots(packed: list[Bins], capacity: int) -> dict[str, np.ndarray]:
    """Where the items of each size go: the ``first`` to ``first + times - 1``-th of a size fill one place in as many bins."""
    rows, given, bin_id = [], {}, 0
    for bins in packed:
        offset = 0
        for size in bins.sizes:
            first = given.get(size, 0)
            rows.append((size, first, bin_id, offset))
            given[size] = first + bins.times
            offset += size
        bin_id += bins.times
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 48) + table[:, 1], "first": table[:, 1], "bin": table[:, 2], "offset": table[:, 3]}


def place(items: DataFrame, size_column: str, order_column: str, capacity: int) -> DataFrame:
    """Give every item of at most ``capacity`` a bin and an offset in it: ``sequence_id``, ``offset``.

    ``items`` is read several times, so it should be a written table;
    ``order_column`` is a 64-bit hash. Only the number of items of each size
    goes to the driver, at most ``capacity`` numbers, so the search covers all
    items together whatever their number. Items then take their places by their
    rank among those of equal size.
    """
    rows = items.withColumn("part", part_of(F.col(order_column), items.count()))
    parts = materialize(part_totals(rows, size_column, "part", F.lit(1)))
    counts = {r[0]: r[1] for r in parts.groupBy(size_column).agg(F.sum("part_total")).collect()}
    slots = _slots(bin_completion(counts, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def slot(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(slots["key"], (size.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": slots["bin"][at] + rank.to_numpy() - slots["first"][at], "offset": slots["offset"][at]})

    rank = F.coalesce(F.count(F.lit(1)).over(within_part(size_column, "part", order_column)), F.lit(0))
    ranked = rows.join(parts.drop("part_total"), [size_column, "part"]).withColumn("rank", F.col("before") + rank)
    return ranked.withColumn("slot", slot(F.col(size_column).cast("long"), "rank")).select(*items.columns, "slot.*")


def pack_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = 1024, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the search finds.

    A document is its token ids and the end-of-text id. Longer ones are cut
    into pieces of ``capacity``, of which the first may be shorter. Returns one
    row per piece: the id, ``piece``, ``start`` and ``length`` (which ids of the
    document it holds), ``ids_crc32`` (their checksum as little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset`` (where it stands). Null and
    empty texts are one id long. Repeated rows are packed each. Columns other
    than the two named are ignored. ``tokenizer`` is a tokenizer file, which all
    executors must have.
    """
    path = tokenizer or tokenizer_path()
    source = Carried(docs, id_column, text_column)
    rows = source.df.select(F.col(source.at[id_column]).alias("id"), F.col(source.at[text_column]).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            at, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = encode(text.as_py())
                n = len(ids) // 4
                borders = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(borders, borders[1:])):
                    at.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a : 4 * b]))
            made = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at, pa.int64())), *made], ["id", "piece", "start", "length", "ids_crc32"])

    cut_up = rows.mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")
    pieces = materialize(cut_up.withColumn("order", F.xxhash64("id", "piece", "ids_crc32")))
    return place(pieces, "length", "order", capacity).drop("order").withColumnRenamed("id", id_column)

"""Compress vectors to a few small codes each, with codebooks that integer arithmetic makes equal however the data is dealt.

Components are scaled to integers and vectors are cut into parts of equal length.  For each part position a codebook of a few
entries is fitted by rounds of assigning every part to its nearest entry and moving the entries to the means.

Each partition keeps its vectors in flat blocks, one order for each part position: parts are sorted along a Hilbert curve and
cut into blocks of ``BLOCK``, for which the least and greatest components and the sums are stored.  In a round, the distances
from a block's box to the entries leave a short list of entries that may be nearest to any of its parts.  A block with one
entry on its list is added as a whole; otherwise the listed entries are compared, each with all blocks that list it.

Only sums and counts for each entry leave the partitions, so a round moves a few numbers per task and no vector.  The blocks
lie in the shared checkpoint folder, from which a lost executor's tasks read them again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir, ship_package

BLOCK = 32  # parts
GREATEST = 1 << 27  # scaled component, so that squared distances and their sums fit a long


@dataclass(frozen=True)
class Codebooks:
    """``entries[p]`` holds the entries for part position p, one row each."""

    entries: np.ndarray

    def written(self) -> str:
        """All components in order, comma-joined."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point (a row of integers) on a Hilbert curve through the box that holds them all.

    Follows J. Skilling, "Programming the Hilbert curve" (2004), for all points at once.
    """
    axes = min(points.shape[1], 62)
    bits = max(1, 62 // axes)
    x = (points[:, :axes] - points[:, :axes].min(axis=0)).T.copy()
    x >>= max(0, int(x.max()).bit_length() - bits)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(axes):
            up = (x[i] >> bit & 1).astype(bool)
            swap = np.where(up, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(up, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(axes):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


@dataclass(frozen=True)
class Blocks:
    """The parts of some vectors at one position, in blocks; the last block repeats a part to be full."""

    order: np.ndarray  # which vector each part comes from
    parts: np.ndarray  # blocks x BLOCK x components
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(parts: np.ndarray) -> "Blocks":
        order = np.argsort(hilbert_keys(parts), kind="stable")
        full = np.append(order, np.repeat(order[-1:], -len(order) % BLOCK))
        return Blocks.read(order, parts[full].reshape(-1, BLOCK, parts.shape[1]))

    @staticmethod
    def read(order: np.ndarray, blocks: np.ndarray) -> "Blocks":
        counts = np.full(len(blocks), BLOCK)
        counts[-1] -= len(blocks) * BLOCK - len(order)
        sums = blocks.sum(axis=1)
        sums[-1] = blocks[-1, : counts[-1]].sum(axis=0)
        return Blocks(order, blocks, blocks.min(axis=1), blocks.max(axis=1), sums, counts)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block and entry, whether it may be nearest to a part inside the block's box."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def assigned(self, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equally near ones, and its squared distance."""
        best = np.full(self.parts.shape[:2], np.iinfo(np.int64).max)
        code = np.zeros(self.parts.shape[:2], np.int64)
        for i, entry in enumerate(entries):
            own = np.flatnonzero(listed[:, i])
            distance = ((self.parts[own] - entry) ** 2).sum(axis=2)
            closer = distance < best[own]
            best[own] = np.where(closer, distance, best[own])
            code[own] = np.where(closer, i, code[own])
        return code, best

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the sum of the parts assigned to it, followed by their count."""
        listed = self.shortlists(entries)
        total = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        alone = listed.sum(axis=1) == 1
        only = listed[alone].argmax(axis=1)
        np.add.at(total, only, np.hstack([self.sums[alone], self.counts[alone, None]]))
        rest = Blocks(self.order, *(a[~alone] for a in (self.parts, self.low, self.high, self.sums, self.counts)))
        code, _ = rest.assigned(entries, listed[~alone])
        real = np.arange(BLOCK) < rest.counts[:, None]
        for i in range(len(entries)):
            own = rest.parts[real & (code == i)]
            total[i] += np.append(own.sum(axis=0), len(own))
        return total


def fits(vector: Column, scale: int) -> Column:
    """Whether a vector has components only that are numbers and not too great."""
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) * scale < GREATEST), F.lit(False)))
    return vector.isNotNull() & (F.size(vector) > 0) & good


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, Codebooks]:
    """Encode ``embedding`` of each row of ``vectors`` by ``parts`` entries of codebooks fitted to all of them.

    Components become ``floor(scale * x)``.  The codebooks start as the parts of the vectors with the smallest ``vec_id``; in
    each round an entry becomes the rounded-down mean of the parts nearest to it, ties going to the first entry, and stays if
    it has none.  Returns ``vec_id``, the columns in ``keep``, ``code`` (two hex digits for each part) and ``error`` (the sum of
    squared distances), and the codebooks.

    Left out are vectors that are null or empty, hold a null, infinite or NaN component or one of ``GREATEST / scale`` or more,
    or differ in length from the one with the smallest id.  A length that isn't a multiple of ``parts`` is filled up with
    zeros.  Repeated rows count and are returned as often as they occur.  An empty table gives empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits, so there can be 1 to 256 entries")
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    good = vectors.where(fits(F.col("embedding"), scale)).select("vec_id", "embedding", *keep)
    first = [r["embedding"] for r in good.orderBy("vec_id", "embedding").select("embedding").limit(entries).collect()]
    length = len(first[0]) if first else 0
    width = -(-length // parts)
    good = good.where(F.size("embedding") == length)

    def scaled(rows: np.ndarray) -> np.ndarray:
        """Integer components by part position, vector and place in the part."""
        whole = np.floor(rows.astype(np.float64) * scale).astype(np.int64)
        return np.pad(whole, ((0, 0), (0, parts * width - length))).reshape(len(rows), parts, width).transpose(1, 0, 2)

    kinds = {c: good.schema[c].dataType.simpleString() for c in ("vec_id", *keep)}

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = scaled(batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
            blocks = [Blocks.of(part) for part in rows]
            own = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch[c]) for c in kinds]
            orders = np.stack([b.order for b in blocks]).astype(np.int32).tobytes()
            stored = np.stack([b.parts for b in blocks]).astype(np.int32).tobytes()
            yield pa.RecordBatch.from_arrays([*own, pa.array([orders]), pa.array([stored])], [*kinds, "orders", "parts"])

    columns = ", ".join(f"`{c}` array<{kind}>" for c, kind in kinds.items())
    table = good.mapInArrow(sort, f"{columns}, orders binary, parts binary").checkpoint()

    def stored(batch: pa.RecordBatch) -> Iterator[tuple[int, list[Blocks]]]:
        for i, (orders, flat) in enumerate(zip(batch["orders"], batch["parts"])):
            order = np.frombuffer(orders.as_buffer(), np.int32).reshape(parts, -1)
            blocks = np.frombuffer(flat.as_buffer(), np.int32).astype(np.int64).reshape(parts, -1, BLOCK, width)
            yield i, [Blocks.read(*own) for own in zip(order, blocks)]

    book = scaled(np.array([v for v in first if len(v) == length])) if first else np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if first else 0):

        def totals(batches: Iterator[pa.RecordBatch], book: np.ndarray = book) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*book.shape[:2], width + 1), np.int64)
            for batch in batches:
                for _, blocks in stored(batch):
                    total += np.stack([own.totals(entries) for own, entries in zip(blocks, book)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "total"])

        # As many rows as the codebooks have components.
        sums = table.select("orders", "parts").mapInArrow(totals, "slot long, total long").groupBy("slot").agg(F.sum("total"))
        total = np.array([n for _, n in sorted(map(tuple, sums.collect()))], np.int64).reshape(*book.shape[:2], width + 1)
        count = total[..., -1:]
        book = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), book)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, blocks in stored(batch):
                codes = np.zeros((len(blocks[0].order), parts), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for p, (own, entries) in enumerate(zip(blocks, book)):
                    code, distance = own.assigned(entries, own.shortlists(entries))
                    codes[own.order, p] = code.ravel()[: len(codes)]
                    error[own.order] += distance.ravel()[: len(codes)]
                text = codes.tobytes().hex()
                step = 2 * parts
                own = [batch[c].slice(i, 1).flatten() for c in kinds]
                code = pa.array([text[j : j + step] for j in range(0, len(text), step)], pa.string())
                yield pa.RecordBatch.from_arrays([*own, code, pa.array(error)], [*kinds, "code", "error"])

    columns = ", ".join(f"`{c}` {kind}" for c, kind in kinds.items())
    return table.mapInArrow(encode, f"{columns}, code string, error long"), Codebooks(book)

"""Row sequences and priority queues that spill to shared storage when over a memory budget.

Files are write-once and read one compressed block at a time, so any cluster file system works.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import zstandard

from flowloom.llm.arrays import lengths_to_offsets, run_start_mask
from flowloom.llm.tasks import resolve_uri

# Bytes of memory budget per block row, chosen so a few of the widest blocks fit on top of it.
BUDGET_PER_ROW = 2**10

# Appends are coalesced up to this size, or per-block overhead would outweigh the data.
SMALL_BLOCK_BYTES = 2**13


class Block:
    """A block of rows, either held in memory or referenced by its location in a spill file."""

    __slots__ = ("rows", "count", "dtype", "row_shape", "file", "offset", "size")

    def __init__(self, rows: np.ndarray):
        self.rows, self.count = rows, len(rows)
        self.dtype = rows.dtype
        self.row_shape = rows.shape[1:]
        self.file, self.offset, self.size = None, 0, 0


class Spool:
    """Per-task block store that spills the newest quarter of its data to a file when over budget.

    The oldest blocks stay in memory because they tend to be read repeatedly.
    Spill files go in a dedicated subfolder of `folder`, which is deleted when the context exits.
    """

    def __init__(self, folder: str, memory_bytes: int):
        self.block_rows = max(4, memory_bytes // BUDGET_PER_ROW)
        self.spilled_bytes = 0
        self._uri = f"{folder}/spool-{uuid.uuid4().hex}"
        self._budget = memory_bytes
        self._files = self._folder = None
        self._in_memory = {}
        self._held = 0
        self._blocks_in = Counter()
        self._encoder = zstandard.ZstdCompressor(1)
        self._decoder = zstandard.ZstdDecompressor()

    def __enter__(self) -> Spool:
        return self

    def __exit__(self, *_) -> None:
        if self._folder:
            self._files.delete_dir(self._folder)

    def keep(self, rows: np.ndarray) -> Block:
        block = Block(rows.copy())
        self._in_memory[block] = None
        self._held += rows.nbytes
        if self._held > self._budget:
            self._spill()
        return block

    def read(self, block: Block) -> np.ndarray:
        if block.file is None:
            return block.rows
        with self._files.open_input_file(block.file) as file:
            content = self._decoder.decompress(file.read_at(block.size, block.offset))
        return np.frombuffer(content, block.dtype).reshape(
            block.count, *block.row_shape
        )

    def release(self, block: Block) -> None:
        if block.file is None:
            del self._in_memory[block]
            self._held -= block.rows.nbytes
            return
        self._blocks_in[block.file] -= 1
        if not self._blocks_in[block.file]:
            self._files.delete_file(block.file)

    def _spill(self) -> None:
        if not self._folder:
            self._files, self._folder = resolve_uri(self._uri)
            self._files.create_dir(self._folder)
        path = f"{self._folder}/{self.spilled_bytes}"
        offset = 0
        with self._files.open_output_stream(
            path, compression=None, buffer_size=2**20
        ) as file:
            while self._held > self._budget * 3 // 4:
                block, _ = self._in_memory.popitem()
                rows, block.rows, block.file, block.offset = (
                    block.rows,
                    None,
                    path,
                    offset,
                )
                block.size = file.write(
                    self._encoder.compress(rows.reshape(-1).view(np.uint8))
                )
                offset += block.size
                self._blocks_in[path] += 1
                self._held -= rows.nbytes
                self.spilled_bytes += rows.nbytes


class Tape:
    """A spillable row sequence supporting appends, in-place reads and draining from either end."""

    def __init__(self, spool: Spool):
        self.spool = spool
        self._blocks = []
        self._length = 0
        self._bounds = None

    def __len__(self) -> int:
        return self._length

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.spool.read, self._blocks)

    def append(self, rows: np.ndarray) -> None:
        self._length, self._bounds = self._length + len(rows), None
        tail = self._blocks[-1].rows if self._blocks else None
        if tail is not None and tail.nbytes + rows.nbytes <= SMALL_BLOCK_BYTES:
            self.spool.release(self._blocks.pop())
            rows = np.concatenate([tail, rows])
        for start in range(0, len(rows), self.spool.block_rows):
            self._blocks.append(
                self.spool.keep(rows[start : start + self.spool.block_rows])
            )

    def drain(self, step: int = 1) -> Iterator[np.ndarray]:
        """Pop all rows in roughly block-sized batches, including rows appended while draining.

        Pass `step=-1` to drain in reverse order.
        """
        while self._blocks:
            chunks, initial_length = [], self._length
            while (
                self._blocks and initial_length - self._length < self.spool.block_rows
            ):
                block = self._blocks.pop(0 if step > 0 else -1)
                chunks.append(self.spool.read(block))
                self.spool.release(block)
                self._length, self._bounds = self._length - block.count, None
            rows = np.concatenate(chunks[::step])
            yield rows if step > 0 else rows.take(np.arange(len(rows))[::-1], axis=0)

    def clear(self) -> None:
        while self._blocks:
            self.spool.release(self._blocks.pop())
        self._length, self._bounds = 0, None

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the rows at ascending `indices`, reading only the blocks that contain them."""
        if self._bounds is None:
            self._bounds = lengths_to_offsets([block.count for block in self._blocks])
        first, last = np.searchsorted(self._bounds, indices[[0, -1]], "right") - 1
        offsets = np.searchsorted(indices, self._bounds[first : last + 2])
        chunks = []
        for i in np.flatnonzero(np.diff(offsets)):
            local_indices = (
                indices[offsets[i] : offsets[i + 1]] - self._bounds[first + i]
            )
            chunks.append(
                self.spool.read(self._blocks[first + i]).take(local_indices, axis=0)
            )
        return np.concatenate(chunks)


class BucketQueue:
    """A monotone priority queue: keys are popped in one pass and never pushed behind the cursor.

    Each key range between consecutive `edges` is a bucket, stored as a `Tape` in insertion order.
    """

    def __init__(self, spool: Spool, edges: np.ndarray):
        self._edges = edges
        self._width = (
            int(edges[1]) if (edges == edges[1] * np.arange(len(edges))).all() else None
        )
        self.buckets = [Tape(spool) for _ in edges[1:]]

    def push(self, keys: np.ndarray, rows: np.ndarray) -> None:
        order, bucket_ids = self.group(keys)
        self.push_grouped(bucket_ids, rows.take(order, axis=0))

    def group(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort `keys` by bucket, and the sorted bucket IDs."""
        if self._width:
            bucket_ids = keys // self._width
        else:
            bucket_ids = np.searchsorted(self._edges, keys, "right") - 1
        bucket_ids = bucket_ids.astype(np.min_scalar_type(len(self.buckets)))
        order = np.argsort(bucket_ids, kind="stable")
        return order, bucket_ids.take(order)

    def push_grouped(self, bucket_ids: np.ndarray, rows: np.ndarray) -> None:
        """Push rows that are already sorted in the order returned by `group`."""
        starts = np.flatnonzero(run_start_mask(bucket_ids))
        offsets = [*starts.tolist(), len(rows)]
        for bucket_id, start, end in zip(
            bucket_ids[starts].tolist(), offsets, offsets[1:]
        ):
            self.buckets[bucket_id].append(rows[start:end])


def sort_rows(
    spool: Spool, blocks: Iterator[np.ndarray], key_col: int, key_limit: int
) -> Iterator[np.ndarray]:
    """Consume `blocks` eagerly and return an iterator of blocks sorted by `key_col`.

    Keys must be distinct non-negative integers below `key_limit`.
    """
    queue = BucketQueue(
        spool, np.arange(0, key_limit + spool.block_rows, spool.block_rows)
    )
    for rows in blocks:
        queue.push(rows[:, key_col], rows)
    buckets = (
        np.concatenate(list(bucket.drain())) for bucket in queue.buckets if len(bucket)
    )
    return (
        _sort_by_slot(rows, rows[:, key_col] - rows[:, key_col].min())
        for rows in buckets
    )


def _sort_by_slot(rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Pigeonhole-sort rows by `slots`, which must be small, distinct integers."""
    row_indices = np.full(slots.max() + 1, -1)
    row_indices[slots] = np.arange(len(rows))
    return rows.take(row_indices.compress(row_indices >= 0), axis=0)

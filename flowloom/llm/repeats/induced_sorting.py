"""External-memory induced suffix sorting with longest common prefix (LCP) lengths.

A suffix is *L-type* if it is greater than the next suffix, and *S-type* otherwise. An *LMS*
(leftmost S-type) suffix, or valley, is an S-type suffix that follows an L-type one. Given sorted
LMS suffixes, an ascending pass over a priority queue places each L-type suffix when its successor
is popped, and a descending pass does the same for S-type suffixes. The LMS suffixes are sorted by
using the same two passes to name the LMS substrings, then recursing on the text of those names.

Each suffix is stored as a tuple that caches its preceding symbols, so a pass rereads the text only
for the rare long run of one type. Only a few blocks are processed at once; the rest are stored in
a `Spool`.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009),
and Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
"""

from collections.abc import Iterator

import numpy as np

from flowloom.llm.arrays import run_start_mask, gather_windows
from flowloom.llm.repeats.spool import BucketQueue, Tape, sort_rows

# A tuple is a row of 32-bit integers whose first HEAD fields are the header. RANK is equal for
# suffixes that the passes cannot distinguish. The last two passes need no ranks and reuse the field
# for the LCP with the previously popped suffix.
POSITION, RANK, HEAD = range(3)
LCP_FIELD = RANK

# The rest of the tuple caches the text up to the suffix's first SYMBOL, in the narrowest dtype that
# fits the alphabet. A symbol is 0 if it is no longer cached or lies outside the text.
CARRIED_SYMBOLS = 8
BEFORE, SYMBOL = CARRIED_SYMBOLS - 2, CARRIED_SYMBOLS - 1

UPWARD, DOWNWARD = 1, -1
QUEUED, INDUCED_HERE, SEED = range(3)
MAX_SYMBOLS = 2**31 - 1


def sorted_suffixes(
    text: Tape, alphabet_size: int, cap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of suffix positions in descending suffix order, with LCPs to the previous one.

    The text must contain symbols in `[1, alphabet_size)`, with `alphabet_size` at most 2^15,
    followed by a 0 sentinel whose suffix is omitted. The text is consumed. LCPs are capped at `cap`.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"a shard must not have more than {MAX_SYMBOLS} symbols")
    for rows in _RecursionLevel(*_compact_alphabet(text, alphabet_size)).suffixes(cap):
        yield rows[:, POSITION], rows[:, LCP_FIELD]


def _compact_alphabet(text: Tape, alphabet_size: int) -> tuple[Tape, np.ndarray]:
    """Return the densely encoded text and its bucket edges. UTF-8 then takes a byte per symbol."""
    is_used = np.zeros(alphabet_size, bool)
    for symbols in text:
        is_used[symbols] = True
    codes = np.cumsum(is_used) - 1
    dense_text = Tape(text.spool)
    codes = codes.astype(np.min_scalar_type(codes[-1]))
    for symbols in text.drain():
        dense_text.append(codes.take(symbols))
    return dense_text, np.arange(is_used.sum() + 1)


class _RecursionLevel:
    """The text at one recursion level.

    Adjacent `edges` delimit a bucket with either a single symbol or at most one block of suffixes.
    """

    def __init__(self, text: Tape, edges: np.ndarray):
        self.text = text
        self.edges = edges
        self.spool = text.spool
        self._dtype = np.min_scalar_type(edges[-1] - 1)
        self._head_symbols = 4 * HEAD // self._dtype.itemsize

    def suffixes(self, cap: int = 0) -> Iterator[np.ndarray]:
        ranks = self._valley_ranks()
        seeds = sort_rows(self.spool, self._valleys(ranks, cap), RANK, len(ranks))
        ranks.clear()
        seeds = self._compared(seeds, cap) if cap else seeds
        return (rows for rows, _ in self._induce(seeds, cap))

    def carried(self, rows: np.ndarray) -> np.ndarray:
        """Return a view of the symbols cached in the given tuples."""
        return rows.view(self._dtype)[:, self._head_symbols :]

    def predecessors(self, rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return tuples for the suffixes that start one symbol before those at `indices`."""
        rows = rows.take(indices, axis=0)
        predecessor_rows = np.empty_like(rows)
        predecessor_rows.reshape(-1).view(self._dtype)[1:] = rows.reshape(-1).view(
            self._dtype
        )[:-1]
        predecessor_rows[:, POSITION], predecessor_rows[:, RANK] = (
            rows[:, POSITION] - 1,
            rows[:, RANK],
        )
        cached_symbols = self.carried(predecessor_rows)
        cached_symbols[:, 0] = 0
        cache_misses = np.flatnonzero(cached_symbols[:, BEFORE] == 0)
        if len(cache_misses):
            refill_positions = predecessor_rows[
                cache_misses, POSITION, None
            ] + np.arange(-SYMBOL, 1)
            positions, inverse = np.unique(refill_positions, return_inverse=True)
            cached_symbols[cache_misses] = self._symbols(positions)[inverse].reshape(
                refill_positions.shape
            )
        return predecessor_rows

    def common_prefix(self, left_pos: int, right_pos: int, cap: int) -> int:
        """Compute the LCP of the suffixes at two positions by reading the text, up to `cap`."""
        differs = self._symbols(left_pos + np.arange(cap)) != self._symbols(
            right_pos + np.arange(cap)
        )
        return np.append(differs, True).argmax()

    def _valley_ranks(self) -> Tape:
        """Return each LMS suffix's rank among the LMS suffixes, in text order."""
        reduced_text, edges = self._named_valleys()
        if edges[-1] == len(reduced_text):
            return reduced_text

        def rank_suffixes() -> Iterator[np.ndarray]:
            num_remaining = len(reduced_text)
            for rows in _RecursionLevel(reduced_text, edges).suffixes():
                yield _make_header_tuples(
                    rows[:, POSITION], num_remaining - 1 - np.arange(len(rows))
                )
                num_remaining -= len(rows)

        by_position = sort_rows(
            self.spool, rank_suffixes(), POSITION, len(reduced_text)
        )
        reduced_text.clear()
        return self._terminated(rows[:, RANK] for rows in by_position)

    def _named_valleys(self) -> tuple[Tape, np.ndarray]:
        """Return the reduced text of LMS substring ranks and its bucket edges."""
        splitters, spacing, num_names = [], self.spool.block_rows, 0

        def assign_descending_names() -> Iterator[np.ndarray]:
            nonlocal num_names
            num_seen, last_rank = 0, -1
            for rows, is_s_type in self._induce(self._valleys()):
                cached_symbols = self.carried(rows)
                rows = rows.compress(
                    is_s_type & (cached_symbols[:, BEFORE] > cached_symbols[:, SYMBOL]),
                    axis=0,
                )
                if len(rows):
                    names = num_names + _cumulative_rank_changes(
                        rows[:, RANK], last_rank
                    )
                    splitters.extend(names[-num_seen % spacing :: spacing])
                    num_seen, num_names, last_rank = (
                        num_seen + len(rows),
                        int(names[-1]),
                        rows[-1, RANK],
                    )
                    yield _make_header_tuples(rows[:, POSITION], names)

        by_position = sort_rows(
            self.spool, assign_descending_names(), POSITION, len(self.text)
        )
        splitter_symbols = num_names + 1 - np.array(splitters, np.int64)
        edges = np.unique(
            np.concatenate(
                [[0, 1, num_names + 1], splitter_symbols, splitter_symbols + 1]
            )
        )
        return (
            self._terminated(num_names + 1 - rows[:, RANK] for rows in by_position),
            edges,
        )

    def _terminated(self, blocks: Iterator[np.ndarray]) -> Tape:
        tape = Tape(self.spool)
        for symbols in blocks:
            tape.append(symbols)
        tape.append(np.zeros(1, np.int32))
        return tape

    def _valleys(self, ranks: Tape | None = None, cap: int = 0) -> Iterator[np.ndarray]:
        """Yield LMS suffix tuples, last block first, with at least `cap` lookahead symbols."""
        next_is_s_type = True
        num_unranked = len(ranks or ())
        lookbehind = self._head_symbols + SYMBOL
        lookahead = cap + -cap % 4
        for end in range(len(self.text), 0, -self.spool.block_rows):
            start = max(0, end - self.spool.block_rows)
            symbols = self._symbols(np.arange(start - lookbehind, end + lookahead + 1))
            padded_block = symbols[lookbehind - 1 : lookbehind + end - start + 1]
            transitions = np.flatnonzero(padded_block[1:] != padded_block[:-1])
            is_s_type = np.append(
                (padded_block[1:] > padded_block[:-1])[transitions], next_is_s_type
            )
            next_is_s_type = is_s_type[int(padded_block[0] != padded_block[1])]
            lms_offsets = transitions.compress(
                ~is_s_type[:-1] & is_s_type[1:] & (transitions < end - start)
            )
            if not len(lms_offsets):
                continue
            rows = gather_windows(
                symbols, lms_offsets, lookbehind + 1 + lookahead
            ).view(np.int32)
            rows[:, POSITION], rows[:, RANK] = start + lms_offsets, 0
            if ranks:
                rows[:, RANK] = ranks.take(
                    np.arange(num_unranked - len(lms_offsets), num_unranked)
                )
                num_unranked -= len(lms_offsets)
            yield rows

    def _compared(
        self, lms_blocks: Iterator[np.ndarray], cap: int
    ) -> Iterator[np.ndarray]:
        """Compute LCPs of sorted LMS suffixes from their lookahead symbols, then drop those."""
        suffix_offset = self._head_symbols + SYMBOL
        prev_symbols = 0
        for rows in lms_blocks:
            symbols = rows.view(self._dtype)
            differs = np.empty(symbols.shape, bool)
            differs[0], prev_symbols = symbols[0] != prev_symbols, symbols[-1].copy()
            np.not_equal(symbols[1:], symbols[:-1], out=differs[1:])
            differs[:, :suffix_offset], differs[:, suffix_offset + cap] = False, True
            rows[:, LCP_FIELD] = differs.argmax(axis=1) - suffix_offset
            yield symbols[:, : suffix_offset + 1].copy().view(np.int32)

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        """Read the symbols at ascending positions, returning 0 for positions outside the text."""
        symbols = np.zeros(len(positions), self._dtype)
        low, high = np.searchsorted(positions, [0, len(self.text)])
        if low < high:
            symbols[low:high] = self.text.take(positions[low:high])
        return symbols

    def _induce(
        self, lms_blocks: Iterator[np.ndarray], cap: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of all suffix tuples in descending order, each with an S-type mask."""
        seeds = BucketQueue(self.spool, self.edges)
        l_type_queue = BucketQueue(self.spool, self.edges)
        for rows in lms_blocks:
            seeds.push(self.carried(rows)[:, SYMBOL], rows)
        for bucket, rows, is_induced in _InductionPass(self, UPWARD, cap).run(seeds):
            l_type_queue.buckets[bucket].append(rows.compress(is_induced, axis=0))
        for _, rows, is_induced in _InductionPass(self, DOWNWARD, cap).run(
            l_type_queue
        ):
            yield rows, is_induced


class _InductionPass:
    """One pass over the symbols, which pops each bucket's induced suffixes and then its seeds."""

    def __init__(self, level: _RecursionLevel, step: int, cap: int):
        self._level = level
        self._step = step
        self._rank = 0
        self._queue = BucketQueue(level.spool, level.edges)
        self._prefixes = _LcpInducer(level, cap) if cap else None

    def run(self, seeds: BucketQueue) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(bucket, rows, is_induced)` for each block in scan order."""
        edges = self._level.edges.tolist()
        # Bucket 0 holds the sentinel when ascending, and only out-of-range suffixes when descending.
        for bucket in range(int(self._step == DOWNWARD), len(edges) - 1)[:: self._step]:
            queued_tape = self._queue.buckets[bucket]
            seed_tape = seeds.buckets[bucket]
            if edges[bucket + 1] - edges[bucket] == 1:
                for is_induced, blocks in (True, queued_tape.drain()), (
                    False,
                    seed_tape.drain(self._step),
                ):
                    for rows in self._stream(blocks, edges[bucket], is_induced):
                        yield bucket, rows, np.full(len(rows), is_induced)
            elif len(queued_tape) or len(seed_tape):
                yield bucket, *self._settle(
                    queued_tape, seed_tape, edges[bucket], edges[bucket + 1]
                )
        self._queue.buckets[0].clear()

    def _stream(
        self, blocks: Iterator[np.ndarray], symbol: int, is_induced: bool
    ) -> Iterator[np.ndarray]:
        """Stream a single-symbol bucket of any size. Its suffixes arrive already sorted."""
        last_rank = -1
        for rows in blocks:
            if self._prefixes:
                self._prefixes.mend(rows, symbol, is_induced, self._step)
            else:
                ranks = self._rank + _cumulative_rank_changes(rows[:, RANK], last_rank)
                last_rank, self._rank = rows[-1, RANK], int(ranks[-1])
                rows[:, RANK] = ranks
            prev_symbols = self._level.carried(rows)[:, BEFORE].copy()
            self._push_predecessors(
                rows, prev_symbols, self._induces(prev_symbols, symbol, is_induced)
            )
            yield rows

    def _settle(
        self, queued_tape: Tape, seed_tape: Tape, low: int, high: int
    ) -> tuple[np.ndarray, ...]:
        """Sort a multi-symbol bucket, including all suffixes induced within the bucket.

        For each symbol, suffixes induced from earlier buckets come first, then those induced within
        this bucket, then the seeds. Each of the three groups is already sorted.
        """
        origins = np.repeat([QUEUED, SEED], [len(queued_tape), len(seed_tape)])
        rows = np.concatenate([*queued_tape.drain(), *seed_tape.drain(self._step)])
        induced_rows = self._offspring(rows, origins, low, high)
        rows = np.concatenate([rows, induced_rows])
        keys = self._keys(
            rows, np.append(origins, np.full(len(induced_rows), INDUCED_HERE)), low
        )
        keys = np.sort(keys + np.arange(len(rows)))
        rows = rows.take(keys & 2**32 - 1, axis=0)
        keys = keys >> 32
        rows[:, RANK] = self._rank + np.cumsum(
            run_start_mask(keys, rows[:, RANK]), dtype=np.int32
        )
        self._rank = int(rows[-1, RANK])

        is_induced, (prev_symbols, symbol) = (
            keys & 3 != SEED,
            self._level.carried(rows).T[BEFORE:].copy(),
        )
        outside_bucket = (prev_symbols < low) | (high <= prev_symbols)
        self._push_predecessors(
            rows,
            prev_symbols,
            self._induces(prev_symbols, symbol, is_induced) & outside_bucket,
        )
        return rows, is_induced

    def _offspring(
        self, rows: np.ndarray, origins: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Return the suffixes induced within a bucket, ranked and sorted.

        Their order follows that of their inducing suffixes and is resolved by pointer doubling.
        """

        def find_local_inducers(
            rows: np.ndarray, is_induced: np.ndarray | bool
        ) -> np.ndarray:
            prev_symbols, symbol = self._level.carried(rows).T[BEFORE:].copy()
            in_bucket = (low <= prev_symbols) & (prev_symbols < high)
            return np.flatnonzero(
                self._induces(prev_symbols, symbol, is_induced) & in_bucket
            )

        roots = find_local_inducers(rows, origins == QUEUED)
        frontier = rows.take(roots, axis=0)
        origins = origins[roots]
        indices = np.arange(len(roots))
        if not len(roots):
            return frontier
        frontier[origins == SEED, RANK] *= self._step
        layers, parent_blocks = [frontier], [indices]
        while len(indices):
            parent_blocks.append(sum(map(len, layers[:-1])) + indices)
            frontier = self._level.predecessors(frontier, indices)
            frontier[:, RANK], indices = 0, find_local_inducers(frontier, True)
            layers.append(frontier)
        rows, parents = np.concatenate(layers), np.concatenate(parent_blocks)
        origins = np.append(origins, np.full(len(rows) - len(roots), INDUCED_HERE))

        order, ranks = _dense_ranks(self._keys(rows, origins, low) + rows[:, RANK])
        for _ in range((len(layers) - 1).bit_length()):
            if ranks[order[-1]] + 1 < len(rows):
                order, ranks = _dense_ranks(ranks * len(rows) + ranks[parents])
                parents = parents[parents]
        rows[:, RANK] = ranks
        return rows.take(order[order >= len(roots)], axis=0)

    def _keys(self, rows: np.ndarray, origins: np.ndarray, low: int) -> np.ndarray:
        """Build sort keys from symbol and origin, leaving the low 32 bits free for a rank."""
        symbols = self._level.carried(rows)[:, SYMBOL].astype(np.int64)
        return self._step * 4 * (symbols - low) + origins << 32

    def _induces(
        self,
        prev_symbols: np.ndarray,
        symbol: np.ndarray | int,
        is_induced: np.ndarray | bool,
    ) -> np.ndarray:
        """Return whether each suffix's predecessor has the type (L or S) that this pass induces."""
        is_ahead = (
            prev_symbols > symbol if self._step == UPWARD else prev_symbols < symbol
        )
        return is_ahead | (is_induced & (prev_symbols == symbol))

    def _push_predecessors(
        self, rows: np.ndarray, prev_symbols: np.ndarray, mask: np.ndarray
    ) -> None:
        indices = np.flatnonzero(mask)
        order, buckets = self._queue.group(prev_symbols.take(indices))
        indices = indices.take(order)
        predecessor_rows = self._level.predecessors(rows, indices)
        if self._prefixes:
            predecessor_rows[:, LCP_FIELD] = self._prefixes.induce(
                rows, indices, buckets
            )
        self._queue.push_grouped(buckets, predecessor_rows)


class _LcpInducer:
    """Induces LCP values alongside the suffix order. Requires one bucket per symbol.

    The LCP of two adjacent suffixes in a bucket is one more than the LCP of their inducing
    suffixes, which is the minimum of all LCP values popped between those two.
    """

    def __init__(self, level: _RecursionLevel, cap: int):
        self._level, self._cap = level, cap
        self._least_since = np.full(level.edges[-1], -1, np.int32)
        self._last = np.zeros(HEAD, np.int32)
        self._last_symbol = None
        self._last_induced = None

    def mend(self, rows: np.ndarray, symbol: int, is_induced: bool, step: int) -> None:
        """Update a popped block in place so each LCP refers to the previously popped suffix."""
        prev_row, self._last = self._last, rows[-1].copy()
        if step == DOWNWARD and not is_induced:
            rows[:, LCP_FIELD] = np.append(prev_row[LCP_FIELD], rows[:-1, LCP_FIELD])
        if symbol != self._last_symbol:
            rows[0, LCP_FIELD] = 0
        elif is_induced != self._last_induced:
            # The LCP at a bucket's single L/S boundary is not induced, so read it from the text.
            boundary_positions = prev_row[POSITION], rows[0, POSITION]
            rows[0, LCP_FIELD] = self._level.common_prefix(
                *boundary_positions, self._cap
            )
        self._last_symbol, self._last_induced = symbol, is_induced

    def induce(
        self, rows: np.ndarray, indices: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return LCPs for the predecessors of `rows[indices]`. Target `buckets` must be sorted."""
        lcps = np.append(rows[:, LCP_FIELD], np.int32(self._cap))
        min_lcps = np.roll(np.minimum.reduceat(lcps, indices + 1), 1)
        first_indices = np.flatnonzero(run_start_mask(buckets))
        last_indices = np.roll(first_indices, -1) - 1
        buckets = buckets[first_indices]
        running_min = np.minimum.accumulate(lcps)
        min_lcps[first_indices] = np.minimum(
            self._least_since[buckets], running_min[indices[first_indices]]
        )
        self._least_since = np.minimum(self._least_since, running_min[-1])
        self._least_since[buckets] = np.minimum.accumulate(lcps[::-1])[::-1][
            indices[last_indices] + 1
        ]
        return np.minimum(min_lcps + 1, self._cap)


def _make_header_tuples(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Build header-only tuples with no cached symbols."""
    rows = np.empty((len(positions), HEAD), np.int32)
    rows[:, POSITION], rows[:, RANK] = positions, ranks
    return rows


def _cumulative_rank_changes(ranks: np.ndarray, last_rank: int) -> np.ndarray:
    """Return the running count of rank changes, where `last_rank` precedes the first row."""
    is_new = run_start_mask(ranks)
    is_new[0] = ranks[0] != last_rank
    return np.cumsum(is_new, dtype=np.int32)


def _dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the zero-based dense rank of each key."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return order, ranks

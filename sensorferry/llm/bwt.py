"""Merge Burrows-Wheeler transforms (BWTs) by interleave refinement (Holt and McMillan, 2014).

Each shard's suffixes are sorted once, independently. The merged order then depends only on how
the shards' rows interleave. Rows that share their first h symbols form a block, and each pass
splits a block by the block ids of the rows h, 2h and more symbols ahead, which are found from the
transforms themselves. The depth therefore multiplies with each pass, no text is compared, and rows
within a shard keep their order. The blocks from all passes give the longest common prefix (LCP)
lengths (as in Egidi and Manzini, 2017).
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np

from sensorferry.llm.hashing import run_starts

# Two ranks and a position must fit into one 63-bit sort key.
MAX_SHARD_SYMBOLS = 2**21 - 1

# A string's symbols are either bytes or words.
type String = bytes | list[bytes]


class _Level(NamedTuple):
    """Each row's block id at ``depth``, and the index of the row ``depth`` symbols ahead."""

    depth: int
    block: np.ndarray
    onward: np.ndarray


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard. The shard's last symbol must be unique.

    Uses prefix doubling, generalized to pack as many ranks as fit into each sort key.
    """
    if len(symbols) > MAX_SHARD_SYMBOLS:
        raise ValueError(
            f"a shard may have {MAX_SHARD_SYMBOLS} symbols, not {len(symbols)}"
        )
    positions = np.arange(len(symbols))
    position_bits = len(symbols).bit_length()
    ranks, depth = symbols.astype(np.int64), 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        factor = (63 - position_bits) // bits
        for shift in range(depth, factor * depth, depth):
            keys <<= bits
            keys[:-shift] |= ranks[shift:]
        keys = np.sort(keys << position_bits | positions)
        order = keys & ((1 << position_bits) - 1)
        starts = run_starts(keys >> position_bits)
        if starts.all():
            return order
        ranks[order] = np.cumsum(starts)
        depth *= factor


def merge(
    transforms: Sequence[np.ndarray], limit: int, floor: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs, sorted by at least their first ``limit`` symbols.

    Rows are numbered consecutively across all transforms. Returns the row indices in merged order
    and the LCP length of each adjacent pair, capped at ``limit``. Lengths below ``floor`` are only
    lower bounds. Every string must end in a unique sentinel symbol.
    """
    offsets = np.cumsum([0, *map(len, transforms)])
    successors = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    levels = [
        _Level(1, np.concatenate(transforms)[successors].astype(np.int64), successors)
    ]
    interleave = np.argsort(levels[0].block, kind="stable")
    sorted_block_ids = np.cumsum(run_starts(levels[0].block[interleave]))

    while levels[-1].depth < limit and sorted_block_ids[-1] < len(interleave):
        depth, block_ids, successors = levels[-1]
        bits = int(block_ids.max()).bit_length()
        keys = block_ids
        lookahead = successors
        factor = min(63 // bits, -(-limit // depth))
        for _ in range(factor - 1):
            keys = keys << bits | block_ids[lookahead]
            lookahead = successors[lookahead]
        # Each shard's keys are already sorted, so the stable sort only merges these runs.
        interleave = np.argsort(keys, kind="stable")
        sorted_block_ids = np.cumsum(run_starts(keys[interleave]))
        refined = np.empty_like(block_ids)
        refined[interleave] = sorted_block_ids
        levels.append(_Level(factor * depth, refined, lookahead))
    return interleave, _common_prefixes(interleave, levels, limit, floor)


def _common_prefixes(
    interleave: np.ndarray, levels: list[_Level], limit: int, floor: int
) -> np.ndarray:
    """Compute LCP lengths by advancing adjacent rows while they share a block, deepest first."""
    upper = interleave[:-1].copy()
    lower = interleave[1:].copy()
    lengths = np.zeros(len(upper), np.int64)
    unresolved = np.arange(len(upper))
    for depth, block_ids, successors in reversed(levels):
        active = unresolved
        while len(
            active := active[block_ids[upper[active]] == block_ids[lower[active]]]
        ):
            lengths[active] += depth
            active = active[lengths[active] < limit]
            upper[active], lower[active] = (
                successors[upper[active]],
                successors[lower[active]],
            )
        partial_lengths = lengths[unresolved]
        unresolved = unresolved[
            (partial_lengths < limit) & (partial_lengths + depth > floor)
        ]
    return np.minimum(lengths, limit)


def repeated_spans(
    shards: Sequence[Sequence[String]], weights: Sequence[int], window: int
) -> list[list[tuple[int, int]]]:
    """Return, for each string in the shards, the spans covered by windows occurring at least twice.

    A string's weight is the number of copies it represents. A repeated window is an interval of
    merged rows with LCP lengths of at least ``window`` and a total weight above one.
    """
    strings = [string for shard in shards for string in shard]
    sizes = np.array([len(string) + 1 for string in strings])
    ends = np.cumsum(sizes)
    symbols, alphabet_size = _encode_symbols(strings)
    symbols = symbols.astype(np.min_scalar_type(alphabet_size + len(strings)))
    symbols[ends - 1] = alphabet_size + np.arange(len(strings))

    transforms, positions, start = [], [], 0
    for end in ends[np.cumsum([len(shard) for shard in shards if shard]) - 1]:
        order = suffix_array(symbols[start:end])
        transforms.append(symbols[start:end][order - 1])
        positions.append(order + start)
        start = end
    interleave, lcp = merge(transforms, limit=window, floor=window)

    suffixes = np.concatenate(positions)[interleave]
    string_ids = np.repeat(np.arange(len(strings)), sizes)
    intervals = np.cumsum(np.concatenate([[False], lcp < window]))
    full_windows = np.flatnonzero(suffixes + window < ends[string_ids[suffixes]])
    suffixes = suffixes[full_windows]
    intervals = intervals[full_windows]
    occurrences = np.bincount(intervals, np.asarray(weights)[string_ids[suffixes]])
    repeats = np.sort(suffixes[occurrences[intervals] > 1])

    spans = [[] for _ in strings]
    span_starts = np.flatnonzero(np.diff(repeats, prepend=-window - 1) > window)
    for first, last in zip(
        repeats[span_starts].tolist(), repeats[np.roll(span_starts, -1) - 1].tolist()
    ):
        string_offset = int(ends[string_ids[first]] - sizes[string_ids[first]])
        spans[string_ids[first]].append(
            (first - string_offset, last + window - string_offset)
        )
    return spans


def _encode_symbols(strings: Sequence[String]) -> tuple[np.ndarray, int]:
    """Return integer symbol ids, with a sentinel slot after each string, and the alphabet size."""
    if isinstance(strings[0], bytes):
        return np.frombuffer(b"\0".join([*strings, b""]), np.uint8), 256
    vocabulary = defaultdict(count().__next__)
    words = chain.from_iterable([*string, b""] for string in strings)
    return np.fromiter(map(vocabulary.__getitem__, words), np.int64), len(vocabulary)

"""Detect benchmark contamination with q-gram filtering (Rasmussen, Stoye and Myers, 2006).

A passage of m characters that matches with at most k edits shares at least m + 1 - q(k + 1) of its
q-grams with the text, all on k + 1 adjacent diagonals. Each item's q-grams are indexed once. Hits
are counted in a sliding window over overlapping diagonal bands, and only passages that reach this
threshold are aligned. The filter has no false negatives, wherever a passage starts in the item,
and the alignment is exact.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    transform,
    xxhash64,
)

from sensorferry.functions.columns import evaluate_once
from sensorferry.functions.tasks import map_values
from sensorferry.llm.frames import (
    digest_of,
    join_lookup,
    unique_column_names,
    text_or_empty,
)
from sensorferry.llm.hashing import code_points, normalized_code_points, window_hashes
from sensorferry.storage.folders import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, edits: int, coverage: double, is_short: boolean>>"
)
# A word boundary is a space, or any position in a script that is written without spaces.
_WORD_BOUNDARY = regex.compile(
    r"[ \p{scx=Han}\p{scx=Hiragana}\p{scx=Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Limit on characters and hits per search. Larger texts are split into overlapping halves to fit.
_BATCH_SIZE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. Texts are normalized to case-folded, space-separated words.

    Every ``passage_chars``-long substring of an item is a passage; a shorter item is one passage.
    A passage allows ``error_rate`` edits per character, capped so that one q-gram stays intact.
    Fuzzy matching would give false positives for items shorter than ``min_chars``, so those must
    match in full, without edits and on word boundaries.
    """

    passage_chars: int = 80
    error_rate: float = 0.08
    q: int = 10
    min_chars: int = 30

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("need 0 < q <= min_chars <= passage_chars")

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return min(int(length * self.error_rate), length // self.q - 1)


def normalized(text: str) -> str:
    """Normalize text for matching."""
    return normalized_code_points(text).tobytes().decode("utf-32-le")


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = 500_000,
) -> DataFrame:
    """Add ``leaks``: the benchmark items with a passage that matches anywhere in ``text``.

    Each entry has the ``item_id``, the minimum ``edits`` of any passage, and ``coverage``, the
    fraction of the item's passages that match. Ids of matching items shorter than ``min_chars`` are
    reported separately in ``short_leaks``. Documents and items with null text or no words never
    match. Duplicate documents are preserved, and duplicate items count once. Existing columns are
    preserved unless an output column has the same name.

    The benchmark is measured and broadcast in blocks of about ``block_chars`` characters, with one
    document scan per block. For all but the last block, only the matches are materialized and
    joined back.
    """
    items_df = (
        benchmark_df.select("item_id", "text").filter(col("text") != "").distinct()
    )
    num_blocks = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
        ),
    )
    item_block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))

    def find_block_leaks(block_id: int) -> Column:
        block_items = [
            tuple(item) for item in items_df.filter(item_block_id == block_id).collect()
        ]
        items_bc = docs_df.sparkSession.sparkContext.broadcast(block_items)
        return map_values(
            text_or_empty(),
            lambda: _build_searcher(items_bc.value, config),
            _LEAKS_SCHEMA,
        )

    digest_col, prior_leaks_col, all_leaks_col = unique_column_names(
        docs_df, "digest", "earlier", "both"
    )
    texts_df = docs_df.select(digest_of(text_or_empty()).alias(digest_col), "text")
    matches_df = None
    for block_id in range(1, num_blocks):
        block_df = evaluate_once(
            texts_df, **{prior_leaks_col: find_block_leaks(block_id)}
        ).filter(size(prior_leaks_col) > 0)
        block_df = block_df.drop("text").distinct()
        grouped = (
            block_df if matches_df is None else block_df.union(matches_df)
        ).groupBy(digest_col)
        merged_df = grouped.agg(
            flatten(collect_list(prior_leaks_col)).alias(prior_leaks_col)
        )
        matches_df = materialize(merged_df, "leaks")

    leaks = find_block_leaks(0)
    if matches_df is not None:
        keyed_df = docs_df.withColumn(digest_col, digest_of(text_or_empty()))
        docs_df = join_lookup(
            keyed_df, matches_df, digest_col, 64 + 40 * size(prior_leaks_col)
        )
        leaks = concat(leaks, coalesce(prior_leaks_col, array()))
    checked_df = evaluate_once(docs_df, **{all_leaks_col: sort_array(leaks)})
    short_leaks = F.filter(all_leaks_col, lambda leak: leak["is_short"])["item_id"]
    long_leaks = F.filter(all_leaks_col, lambda leak: ~leak["is_short"])
    long_leaks = transform(long_leaks, lambda leak: leak.dropFields("is_short"))
    return checked_df.withColumns(
        {"short_leaks": short_leaks, "leaks": long_leaks}
    ).drop(digest_col, prior_leaks_col, all_leaks_col)


def _build_searcher(
    items: Sequence[tuple[int, str]], config: MatchConfig
) -> Callable[[str], list[tuple]]:
    items = [(item_id, normalized(text)) for item_id, text in items]
    index = _QGramIndex(
        [item for item in items if len(item[1]) >= config.min_chars], config
    )
    short_ids = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for item_id, item in items:
        if 0 < len(item) < config.min_chars:
            short_ids[item].append(item_id)
            automaton.add_word(item, item)
    automaton.make_automaton()

    def search(text: str) -> list[tuple]:
        leaks = [(*leak, False) for leak in index.leaks(text)]
        for item in (
            _find_whole_word_matches(automaton, normalized(text)) if short_ids else ()
        ):
            leaks += [(item_id, 0, 1.0, True) for item_id in short_ids[item]]
        return leaks

    return search


def _find_whole_word_matches(automaton: ahocorasick.Automaton, text: str) -> set[str]:
    """Return the automaton's matches that start and end on word boundaries."""
    text = f" {text} "
    return {
        item
        for end_index, item in automaton.iter(text)
        if all(
            _WORD_BOUNDARY.search(text, pos, pos + 2)
            for pos in (end_index - len(item), end_index)
        )
    }


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


class _QGramIndex:
    """Q-gram index over a block of concatenated items. Passages are identified by start offset."""

    def __init__(self, items: Sequence[tuple[int, str]], config: MatchConfig):
        item_lengths = np.array([len(text) for _, text in items], np.int64)
        item_ends = np.cumsum(item_lengths)
        self.q = config.q
        self.ids = [item_id for item_id, _ in items]
        self.lengths = np.minimum(item_lengths, config.passage_chars)
        self.first_passage, self.last_passage = (
            item_ends - item_lengths,
            item_ends - self.lengths,
        )
        self.passage_counts = (item_lengths - self.lengths + 1).tolist()
        self.budgets = np.array(
            [config.budget(length) for length in self.lengths], np.int64
        )
        self.needed = self.lengths + 1 - self.q * (self.budgets + 1)
        self.max_edits = config.budget(config.passage_chars)
        self.longest_match = config.passage_chars + self.max_edits

        self.codes = code_points("".join(text for _, text in items))
        self.item_at = np.repeat(np.arange(len(items)), item_lengths)
        offsets = _concat_ranges(self.first_passage, item_lengths - self.q + 1)
        hashes = window_hashes(self.codes, self.q)[offsets]
        self.places = offsets[np.argsort(hashes)]
        self.grams, self.counts = np.unique(hashes, return_counts=True)
        self.firsts = np.cumsum(self.counts) - self.counts
        filter_bits = (16 * len(self.grams) + 1).bit_length()
        self.shift = np.uint64(64 - filter_bits)
        self.may_hold = np.zeros(1 << filter_bits, bool)
        self.may_hold[self.grams >> self.shift] = True

    def leaks(self, text: str) -> list[tuple[int, int, float]]:
        matches_by_item = defaultdict(dict)
        for passage, edits in self._occurrences(normalized_code_points(text)):
            item_matches = matches_by_item[self.item_at[passage]]
            item_matches[passage] = min(edits, item_matches.get(passage, edits))
        return [
            (
                self.ids[item_index],
                min(edits.values()),
                len(edits) / self.passage_counts[item_index],
            )
            for item_index, edits in matches_by_item.items()
        ]

    def _occurrences(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each matching passage with its edit distance, possibly more than once."""
        shared_grams = self._shared_grams(text) if len(text) <= _BATCH_SIZE else None
        exceeds_batch_size = (
            shared_grams is None or self.counts[shared_grams[1]].sum() > _BATCH_SIZE
        )
        if exceeds_batch_size and len(text) > 4 * self.longest_match:
            yield from self._occurrences(text[: len(text) // 2 + self.longest_match])
            yield from self._occurrences(text[len(text) // 2 :])
            return
        hits = self._dense_bands(len(text), *(shared_grams or self._shared_grams(text)))
        for passages, min_diagonals, seed_diagonals in (
            self._dense_passages(*hits) if hits else ()
        ):
            edits = np.zeros(len(passages), np.int64)
            if (is_inexact := self._differ(text, passages, seed_diagonals)).any():
                edits[is_inexact] = self._banded_edits(
                    text, passages[is_inexact], min_diagonals[is_inexact]
                )
            within_budget = edits <= self.budgets[self.item_at[passages]]
            yield from zip(
                passages[within_budget].tolist(), edits[within_budget].tolist()
            )

    def _shared_grams(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text positions of indexed q-grams and their indices in ``self.grams``."""
        hashes = window_hashes(text, self.q)
        positions = np.flatnonzero(self.may_hold[(hashes >> self.shift).view(np.int64)])
        gram_ids = np.minimum(
            np.searchsorted(self.grams, hashes[positions]), len(self.grams) - 1
        )
        is_indexed = self.grams[gram_ids] == hashes[positions]
        return positions[is_indexed], gram_ids[is_indexed]

    def _dense_bands(
        self, text_length: int, positions: np.ndarray, gram_ids: np.ndarray
    ) -> tuple[np.ndarray, ...] | None:
        """Return hits in bands that meet the q-gram lemma threshold over a whole item, or None.

        Each hit has its band, that band's lowest diagonal, its own diagonal and its offset in the
        concatenated items. A band is two adjacent bins of k + 1 diagonals, so bands overlap by half.
        """
        counts = self.counts[gram_ids]
        offsets = self.places[_concat_ranges(self.firsts[gram_ids], counts)]
        diagonals = np.repeat(positions, counts) - offsets
        bin_width = self.max_edits + 1
        item_stride = text_length + len(self.codes) + 1
        hit_bins = (
            self.item_at[offsets] * item_stride
            + (diagonals + len(self.codes)) // bin_width
        )
        bins, band_counts = np.unique(hit_bins, return_counts=True)
        band_counts[:-1] += band_counts[1:] * (bins[1:] == bins[:-1] + 1)
        dense_bands = bins[band_counts >= self.needed[bins // item_stride]]
        if not len(dense_bands):
            return None

        bands = np.concatenate([hit_bins, hit_bins - 1])
        selected = np.flatnonzero(
            dense_bands.take(np.searchsorted(dense_bands, bands), mode="clip") == bands
        )
        selected = selected[
            np.lexsort((offsets[selected % len(offsets)], bands[selected]))
        ]
        bands = bands[selected]
        hits = selected % len(offsets)
        return (
            bands,
            bands % item_stride * bin_width - len(self.codes),
            diagonals[hits],
            offsets[hits],
        )

    def _dense_passages(
        self,
        bands: np.ndarray,
        min_diagonals: np.ndarray,
        diagonals: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of passages with enough hits in a band, from hits sorted by band and offset.

        Each passage is emitted at its first hit, with the band's lowest diagonal and the hit's own.
        """
        item_indices = self.item_at[offsets]
        last_hits = np.arange(len(offsets)) + self.needed[item_indices] - 1
        meets_threshold = (last_hits < len(offsets)) & (
            bands.take(last_hits, mode="clip") == bands
        )
        covering_starts = (
            offsets.take(last_hits, mode="clip") + self.q - self.lengths[item_indices]
        )
        min_starts = np.maximum(covering_starts, self.first_passage[item_indices])
        min_starts[1:] = np.maximum(
            min_starts[1:], (offsets[:-1] + 1) * (bands[1:] == bands[:-1])
        )
        counts = np.minimum(offsets, self.last_passage[item_indices]) - min_starts + 1
        first_hits = np.flatnonzero(meets_threshold & (counts > 0))
        if not len(first_hits):
            return
        batch_ids = np.cumsum(counts[first_hits]) // _ALIGNMENT_BATCH_SIZE
        for batch in np.split(first_hits, np.flatnonzero(np.diff(batch_ids)) + 1):
            hits = np.repeat(batch, counts[batch])
            yield _concat_ranges(min_starts[batch], counts[batch]), min_diagonals[
                hits
            ], diagonals[hits]

    def _differ(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Flag passages that differ from the text on their diagonal and so need alignment."""
        lengths = self.lengths[self.item_at[passages]]
        offsets = passages[:, None] + np.minimum(
            np.arange(lengths.max()), lengths[:, None] - 1
        )
        positions = offsets + diagonals[:, None]
        out_of_bounds = (positions[:, 0] < 0) | (positions[:, -1] >= len(text))
        return out_of_bounds | (
            text.take(positions, mode="clip") != self.codes[offsets]
        ).any(axis=1)

    def _banded_edits(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return each passage's minimum edit distance to a substring of the text near its band."""
        band = np.arange(4 * self.max_edits + 2, dtype=np.int32)
        lengths = self.lengths[self.item_at[passages]]
        starts = passages + diagonals - self.max_edits
        positions = starts[:, None] + np.arange(lengths.max() + len(band))
        in_bounds = (positions >= 0) & (positions < len(text))
        text_windows = np.where(in_bounds, text.take(positions, mode="clip"), 0)
        patterns = self.codes.take(
            passages[:, None] + np.arange(lengths.max()), mode="clip"
        )

        costs = np.zeros((len(passages), len(band)), np.int32)
        min_edits = np.full((lengths.max(), len(passages)), self.max_edits + 1)
        for row in range(lengths.max()):
            next_costs = costs + (
                text_windows[:, row : row + len(band)] != patterns[:, row, None]
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
            costs = np.minimum.accumulate(next_costs - band, axis=1) + band
            min_edits[row] = costs.min(axis=1)
            if min_edits[row].min() > self.max_edits:
                break
        return min_edits[lengths - 1, np.arange(len(passages))]

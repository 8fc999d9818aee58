"""Threshold-scaled sketches of texts (FracMinHash; Irber and others, 2022), in built-in functions.

A fingerprint keeps every shingle hash in the lowest ``fraction`` of the hash range. It so grows
with its text, and whether a shingle is kept does not depend on the text that holds it. That makes
fingerprints mergeable, and lets a short text be looked for in a far longer one.

Everything here is a column expression: nothing is shuffled, and the work is linear in the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    array_union,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sensorferry.functions.columns import to_column, bind_once
from sensorferry.llm.frames import text_or_empty

SAMPLE_FRACTION = 1 / 8
SHINGLE_WORDS = 5

_WORD = r"[\p{L}\p{N}]+"


def fingerprint(
    text: Column | str,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """The ascending, distinct hashes that the sketch retains of a whole text.

    Words are lower-cased runs of letters and digits. A text with too few of them is one shingle,
    and one with none is its own shingle; null counts as empty. The smallest hash is retained even
    if it lies above the threshold, so that no fingerprint is empty and short texts differ.
    """
    text = text_or_empty(text)

    def shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda at: xxhash64(*(get(words, at + i) for i in range(shingle_words))),
        )
        return when(size(words) > 0, hashes).otherwise(array(xxhash64(text)))

    words = regexp_extract_all(lower(text), lit(_WORD), 0)
    return _sample_hashes(bind_once(words, shingles), fraction)


def merged(
    left: Column | str, right: Column | str, fraction: float = SAMPLE_FRACTION
) -> Column:
    """The fingerprint of all shingles of two texts, from their fingerprints alone."""
    return _sample_hashes(concat(left, right), fraction)


def resemblance(left: Column | str, right: Column | str) -> Column:
    """An estimate of the Jaccard similarity of two texts; 1 for equal fingerprints."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def containment(
    part: Column | str, whole: Column | str, fraction: float = SAMPLE_FRACTION
) -> Column:
    """An estimate of the share of one text's shingles that another has, whatever their sizes.

    It is null where ``part`` is too short to have a hash below the threshold.
    """
    sampled = _filter_below_threshold(to_column(part), fraction)
    return try_divide(size(array_intersect(sampled, whole)), size(sampled))


def to_hex(hashes: Column | str) -> Column:
    """A fingerprint as text, with sixteen hexadecimal digits for each hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _sample_hashes(hashes: Column, fraction: float) -> Column:
    return sort_array(
        bind_once(
            hashes,
            lambda h: array_union(
                _filter_below_threshold(h, fraction), array(array_min(h))
            ),
        )
    )


def _filter_below_threshold(hashes: Column, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    highest = int(fraction * 2**64) - 2**63 - 1
    return F.filter(hashes, lambda value: value <= highest)

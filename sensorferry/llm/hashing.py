"""Text normalization and sliding-window hashing for use on executors."""

import numpy as np

_SPACE = np.uint32(ord(" "))
_UNDERSCORE = np.uint32(ord("_"))
# The odd number closest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalized_code_points(text: str) -> np.ndarray:
    """Return case-folded, space-separated words (letters, digits, underscores) as code points."""
    codes = code_points(text.casefold() + " ")
    is_word_char = np.strings.isalnum(codes.view("<U1")) | (codes == _UNDERSCORE)
    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    return np.where(is_word_char, codes, _SPACE)[keep_mask][:-1]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values to 64 bits in about log2(width) vector steps."""
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        current_width += step
    return _mix_hashes(hashes)


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's word shingles. The result is never empty.

    A text with too few words forms one shingle. A text with no words is hashed as is.
    """
    codes = normalized_code_points(text)
    if len(codes):
        codes = np.append(_SPACE, codes)
        starts = np.flatnonzero(codes == _SPACE)
    else:
        codes = code_points(" " + text)
        starts = np.zeros(1, np.int64)
    # Hash each character with its offset in the word, then sum the results to get the word hash.
    offsets = np.arange(len(codes)) - np.repeat(
        starts, np.diff(starts, append=len(codes))
    )
    char_hashes = _mix_hashes(
        _mix_hashes(_mix_hashes((offsets << 32 | codes).view(np.uint64)))
    )
    word_hashes = np.add.reduceat(char_hashes, starts)
    hashes = np.sort(window_hashes(word_hashes, min(shingle_words, len(word_hashes))))
    return hashes[run_starts(hashes)]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes >> np.uint64(29)
    mixed ^= hashes
    mixed *= _MULTIPLIER
    return mixed

"""Fuzzy matching of short license notices.

If a phrase is split into k + 1 seeds, any match with at most k edits contains one seed unchanged.
An Aho-Corasick automaton finds all seeds in a single pass over the text, and only the words around
each hit are verified with the ``regex`` library's fuzzy matching.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from sensorferry.functions.tasks import map_values
from sensorferry.llm.frames import text_or_empty, with_struct_fields

# Common license and copyright notice phrases, mapped to their labels.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "apache license version 2": "apache-2",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "released into the public domain": "public-domain",
    "under the mit license": "mit",
}

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_CASE_FOLD_TABLE = bytes(
    code if _WORD.match(chr(code)) else 32 for code in range(256)
).lower()
_FINDINGS_SCHEMA = """n_words long, notices array<struct<
    label: string, phrase: string, edits: int, word: long, start: long, end: long>>"""


class _Match(NamedTuple):
    """A phrase match, with offsets into the normalized text (words joined by single spaces)."""

    start: int
    end: int
    edits: int
    phrase: str


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, error_rate: float = 0.1
) -> DataFrame:
    """Scan each row's full ``text`` and add ``n_words`` and ``notices``, ordered by position.

    Phrases match on word boundaries, ignoring ASCII case and punctuation, with up to
    ``floor(len(phrase) * error_rate)`` edits. Numbers, such as versions, must match exactly.
    Each notice has a ``label``, ``phrase``, ``edits``, the index of its first ``word``, and
    ``start`` and exclusive ``end`` offsets in code points. All exact matches are reported. A fuzzy
    match is dropped if it overlaps a better match, with ties going to the earlier one.

    Null or empty text yields no words and no notices. Rows are scanned independently, without a
    shuffle, so duplicate rows are preserved. Existing columns are kept unless an output column has
    the same name.
    """
    labels = {
        b" ".join(_tokenize(phrase)).decode(): label
        for phrase, label in notices.items()
    }
    if not labels or "" in labels or not 0 <= error_rate <= 0.5:
        raise ValueError(
            "give phrases that have words, and an error rate from 0 to 0.5"
        )
    findings = map_values(
        text_or_empty(), lambda: _Scanner(labels, error_rate).scan, _FINDINGS_SCHEMA
    )
    return with_struct_fields(docs, findings)


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_CASE_FOLD_TABLE).split()


class _Scanner:
    def __init__(self, labels: Mapping[str, str], error_rate: float):
        self.labels = labels
        self.budgets = {phrase: int(len(phrase) * error_rate) for phrase in labels}
        self.patterns = {
            phrase: regex.compile(rf"(?b)(?:{regex.escape(phrase)}){{e<={max_edits}}}")
            for phrase, max_edits in self.budgets.items()
        }
        seed_index = defaultdict(list)
        for phrase, max_edits in self.budgets.items():
            boundaries = [
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                seed_index[phrase[start:end]].append((phrase, end - 1))
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        words = _tokenize(text)
        normalized = f" {b' '.join(words).decode()} "
        candidates = {
            (phrase, seed_end - offset)
            for seed_end, occurrences in self.seeds.iter(normalized)
            for phrase, offset in occurrences
        }
        matches = {
            m
            for phrase, pos in candidates
            for m in self._verify(normalized, phrase, pos)
        }
        return len(words), (
            list(self._located(text, normalized, _resolve_overlaps(matches)))
            if matches
            else []
        )

    def _verify(self, normalized: str, phrase: str, pos: int) -> Iterator[_Match]:
        """Yield the word-aligned matches near ``pos`` that are within the phrase's edit budget."""
        shifts = range(-self.budgets[phrase], self.budgets[phrase] + 1)
        starts = [
            pos + i
            for i in shifts
            if pos + i > 0 and normalized.startswith(" ", pos + i - 1)
        ]
        ends = [
            end
            for i in shifts
            if normalized.startswith(" ", end := pos + len(phrase) + i)
        ]
        for start in starts:
            for end in ends:
                match = self.patterns[phrase].fullmatch(normalized[start:end])
                if match and _numeric_tokens(match[0]) == _numeric_tokens(phrase):
                    yield _Match(start, end, sum(match.fuzzy_counts), phrase)

    def _located(
        self, text: str, normalized: str, matches: list[_Match]
    ) -> Iterator[tuple]:
        spans = [word.span() for word in _WORD.finditer(text)]
        first, cursor = 0, 1
        for start, end, edits, phrase in matches:
            first = first + normalized.count(" ", cursor, start)
            cursor = start
            last = first + normalized.count(" ", start, end)
            yield self.labels[phrase], phrase, edits, first, spans[first][0], spans[
                last
            ][1]


def _numeric_tokens(text: str) -> list[str]:
    return [word for word in text.split() if word.isdigit()]


def _resolve_overlaps(matches: set[_Match]) -> list[_Match]:
    selected, covered = [], set()
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        span = range(match.start, match.end)
        if match.edits == 0 or covered.isdisjoint(span):
            selected.append(match)
            covered.update(span)
    return sorted(selected)

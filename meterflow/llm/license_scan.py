"""License detection using a single word-level suffix automaton built from all license templates.

Each text is streamed through the automaton, which returns the longest template match ending at each word. Long matches
that appear in the same order in the text and the template are chained, so a notice is still detected with substituted
names, comment markers or small edits. No shuffle is required.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.llm.license_texts import TEMPLATES, Template
from meterflow.llm.ragged import places_in
from meterflow.llm.suffix_automaton import SuffixAutomaton
from meterflow.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    iter_text_slices,
)

_SCAN_SCHEMA = """struct<n_words: long, findings: array<struct<start: long, end: long, label: string, is_base: boolean,
    coverage: double, template_spans: array<array<long>>>>>"""


class Match(NamedTuple):
    """A maximal run of words common to a text and a template."""

    start: int
    template_start: int
    length: int


class Chain(NamedTuple):
    """A linked list of matches in the same order in text and template, with the number of words they cover."""

    match: Match
    earlier: "Chain | None"
    start: int
    covered: int

    @property
    def end(self) -> int:
        return self.match.start + self.match.length

    def extended(self, match: Match) -> "Chain | None":
        """Return this chain with ``match`` appended, or None unless it extends the chain in both text and template."""
        overlap = max(
            0,
            self.end - match.start,
            self.match.template_start + self.match.length - match.template_start,
        )
        return (
            Chain(match, self, self.start, self.covered + match.length - overlap)
            if overlap < match.length
            else None
        )

    def template_spans(self) -> list[list[int]]:
        spans, chain = [], self
        while chain:
            spans.append(
                [
                    chain.match.template_start,
                    chain.match.template_start + chain.match.length,
                ]
            )
            chain = chain.earlier
        return spans[::-1]


class LicenseScanner:
    """Matches texts against license templates using a suffix automaton and match chaining.

    :param min_match: minimum number of words in a match, unless it is a complete phrase.
    :param max_gap: maximum number of text words between consecutive matches in a chain.
    :param min_coverage: minimum fraction of a template's words that a chain must cover.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 30,
        min_coverage: float = 0.5,
    ):
        self._templates = templates
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        self._vocabulary = words.vocabulary
        self._sizes = words.counts.tolist()
        self._needed = [
            size if t.is_phrase else min(size, min_match)
            for t, size in zip(templates, self._sizes)
        ]
        self._pairs = np.unique(self._pair_codes(words.ids)[np.diff(words.owners) == 0])
        self._lone_words = words.ids[np.take(self._needed, words.owners) == 1]
        self._automaton = SuffixAutomaton(
            words.ids[start:stop].tolist() for start, stop in pairwise(words.offsets)
        )
        # Map each state to its (template, end position) occurrences, if it can meet that template's minimum length.
        self._places = defaultdict(list)
        for template_id, states in enumerate(self._automaton.prefix_states):
            for end, prefix_state in enumerate(states, 1):
                for state in self._automaton.suffix_states(prefix_state):
                    if self._automaton.lengths[state] >= self._needed[template_id]:
                        self._places[state].append((template_id, end))

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Scan an array of texts. See ``scan_licenses`` for the result schema."""
        words = split_words(texts, ALPHANUMERIC)
        matches = [defaultdict(dict) for _ in range(len(texts))]
        for text_id, offset, symbols in self._stretches(words):
            for template_id, match in self._matches(symbols, offset):
                # Key by start positions so that each extension of a match overwrites the shorter version.
                matches[text_id][template_id][match[:2]] = match
        fields = {
            "start": pa.int64(),
            "end": pa.int64(),
            "label": pa.string(),
            "is_base": pa.bool_(),
        }
        finding_type = pa.struct(
            fields
            | {
                "coverage": pa.float64(),
                "template_spans": pa.list_(pa.list_(pa.int64())),
            }
        )
        findings = pa.array(
            [sorted(self._findings(by_template)) for by_template in matches],
            pa.list_(finding_type),
        )
        return pa.StructArray.from_arrays(
            [words.counts, findings], ["n_words", "findings"]
        )

    def _pair_codes(self, symbols: np.ndarray) -> np.ndarray:
        return symbols[:-1].astype(np.int64) * (len(self._vocabulary) + 1) + symbols[1:]

    def _stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, word offset and symbols of each run whose bigrams all occur in some template.

        No match can span any other bigram, so the automaton does not need to be traversed there.
        """
        symbols = words.places_in(self._vocabulary)[words.ids]
        is_bigram = np.zeros(len(symbols) + 1, bool)
        is_bigram[1:-1] = places_in(self._pairs, self._pair_codes(symbols)) >= 0
        is_bigram[words.offsets] = False
        in_run = is_bigram[:-1] | is_bigram[1:] | np.isin(symbols, self._lone_words)
        starts = np.flatnonzero(in_run & ~is_bigram[:-1])
        stops = np.flatnonzero(in_run & ~is_bigram[1:]) + 1
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        for row, offset, start, stop in np.column_stack(
            [rows, starts - words.offsets[rows], starts, stops]
        ).tolist():
            yield row, offset, symbols[start:stop].tolist()

    def _matches(self, symbols: list[int], offset: int) -> Iterator[tuple[int, Match]]:
        """For each word, yield the longest match ending at each template position, if it meets the minimum length."""
        for end, (longest_state, max_length) in enumerate(
            self._automaton.matching_statistics(symbols), offset + 1
        ):
            lengths = {}
            for state in self._automaton.suffix_states(longest_state):
                for occurrence in self._places.get(state, ()):
                    lengths.setdefault(
                        occurrence, min(max_length, self._automaton.lengths[state])
                    )
            for (template_id, template_end), length in lengths.items():
                if length >= self._needed[template_id]:
                    yield template_id, Match(
                        end - length, template_end - length, length
                    )

    def _chains(self, matches: list[Match]) -> Iterator[Chain]:
        """For each match against a single template, yield the highest-coverage chain ending in that match."""
        active_chains = []
        for match in sorted(matches):
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self._max_gap
            ]
            candidates = [
                Chain(match, None, match.start, match.length),
                *(c.extended(match) for c in active_chains),
            ]
            active_chains.append(
                max(
                    filter(None, candidates),
                    key=lambda chain: (chain.covered, chain.start),
                )
            )
            yield active_chains[-1]

    def _findings(self, matches: dict[int, dict[tuple, Match]]) -> Iterator[tuple]:
        """Yield all phrases, and the notices that don't overlap a higher-scoring one (licenses share much wording)."""
        chains = [
            (
                chain.covered / self._sizes[template_id],
                self._templates[template_id],
                chain,
            )
            for template_id, template_matches in matches.items()
            for chain in self._chains(list(template_matches.values()))
            if chain.covered >= self._min_coverage * self._sizes[template_id]
        ]
        accepted_spans = []
        for coverage, template, chain in sorted(
            chains, key=lambda x: (-x[0] * x[2].covered, x[1], x[2].start)
        ):
            if not template.is_phrase:
                index = bisect(accepted_spans, (chain.end,))
                if index and accepted_spans[index - 1][1] > chain.start:
                    continue
                insort(accepted_spans, (chain.start, chain.end))
            yield chain.start, chain.end, template.label, template.is_base, coverage, chain.template_spans()


def scan_licenses(text: Column, scanner: LicenseScanner | None = None) -> Column:
    """Return a struct of the text's total ``n_words`` and its ``findings``, sorted by position.

    Each finding has the word range from ``start`` to ``end`` (exclusive), the template's ``label`` and ``is_base``, the
    matched ``template_spans``, and ``coverage``, the fraction of the template matched. Ties between notices matching
    the same words go to the label that sorts first. A null text has no words and no findings.
    """
    scanner = scanner or LicenseScanner()

    @F.arrow_udf(_SCAN_SCHEMA)
    def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(scanner.scan, iter_text_slices(batches))

    return find_licenses(text)

"""Detect license notices in texts, including reworded or line-wrapped ones.

All templates are indexed in one suffix automaton. A single pass over a text gives the longest match
ending at each word. Long matches that appear in the same order in both the text and a template are
chained, and a chain with enough template coverage is reported as a notice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rxcadence.llm import license_notices
from rxcadence.llm.suffix_automaton import ROOT, SuffixAutomaton
from rxcadence.llm.texts import size_batched_udf, split_words, utf8_bytes

# Word characters are ASCII letters and digits, plus all non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

FINDINGS_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string,"
    " labels string, score double,"
    " notices array<struct<label: string, first_word: long, last_word: long, coverage: double>>"
)

LicenseTexts = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class LicenseCatalog:
    """License phrases and templates to search for, with the fuzzy matching thresholds.

    A match needs `min_match` words, and chained matches may be up to `max_gap` words apart. A
    notice must cover `min_coverage` of its template and at least `min_words` words, or the whole
    template if it is shorter.
    """

    phrases: LicenseTexts = license_notices.PHRASES
    templates: LicenseTexts = license_notices.TEMPLATES
    min_match: int = 3
    max_gap: int = 12
    min_coverage: float = 0.7
    min_words: int = 8


def scan_licenses(
    documents: DataFrame, catalog: LicenseCatalog = LicenseCatalog()
) -> DataFrame:
    """Return `doc_id` and the license findings for each row's full `text`.

    Word positions are zero-based. `n_base` counts occurrences of the catalog's phrases,
    `first_word` and `last_word` are their first and last start positions (null if there are none),
    and `base_labels` lists their labels. `notices` holds the spans that match a phrase or template.
    Overlaps are resolved by highest coverage, then longest match, earliest start and catalog order.
    `labels` is the union of the base and notice labels. `score` is the highest template coverage of
    any chain, including chains too short to be a notice.

    Null or empty text yields no words, empty labels and a score of 0. Rows are scanned
    independently, so duplicates are preserved and there is no shuffle. Other columns are not read.
    """
    findings_type = to_arrow_type(StructType.fromDDL(FINDINGS_SCHEMA))
    scan_udf = size_batched_udf(
        documents.sparkSession,
        lambda: _LicenseScanner(catalog, findings_type),
        FINDINGS_SCHEMA,
    )
    findings_df = documents.select("doc_id", scan_udf(utf8_bytes()).alias("findings"))
    return findings_df.select("doc_id", "findings.*")


class _Match(NamedTuple):
    """A word sequence shared by a text and a template. End positions are exclusive."""

    text_end: int
    template_end: int
    length: int


class _MatchChain(NamedTuple):
    template: int
    covered: int
    text_start: int
    last: _Match


class _LicenseScanner:
    """Scans batches of texts for licenses. Phrases are indexed as the first templates."""

    def __init__(self, catalog: LicenseCatalog, findings_type: pa.DataType):
        self._catalog = catalog
        self._findings = findings_type
        templates = [*catalog.phrases, *catalog.templates]
        texts = pa.array([text for _, text in templates], pa.string())
        words, offsets = split_words(texts, SEPARATORS)
        encoded_words = words.dictionary_encode()
        tokens = encoded_words.indices.to_pylist()
        self._vocabulary = encoded_words.dictionary
        self._labels = [label for label, _ in templates]
        self._sizes = np.diff(offsets).tolist()
        self._shortest_match = max(1, min([catalog.min_match, *self._sizes]))
        self._automaton = SuffixAutomaton(
            [tokens[start:end] for start, end in pairwise(offsets)]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts, SEPARATORS)
        tokens = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        matches = defaultdict(lambda: defaultdict(list))
        for text_idx, start, end in self._known_runs(tokens, offsets):
            position = start - int(offsets[text_idx])
            for template, match in self._long_matches(
                tokens[start:end].tolist(), position
            ):
                matches[text_idx][template].append(match)
        rows = [
            {"n_words": n_words, **self._summary(matches.get(text_idx, {}))}
            for text_idx, n_words in enumerate(np.diff(offsets).tolist())
        ]
        return pa.array(rows, self._findings)

    def _known_runs(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return runs of in-vocabulary words. Other words would only reset the automaton."""
        in_vocab = tokens >= 0
        continues_run = np.zeros(len(tokens) + 1, bool)
        continues_run[1:-1] = in_vocab[1:] & in_vocab[:-1]
        continues_run[offsets] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        ends = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        long_enough = ends - starts >= self._shortest_match
        starts = starts[long_enough]
        ends = ends[long_enough]
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        return zip(text_indices.tolist(), starts.tolist(), ends.tolist())

    def _long_matches(
        self, tokens: list[int], position: int
    ) -> Iterator[tuple[int, _Match]]:
        """Yield each template's maximal matches, ordered by end position."""
        statistics = self._automaton.matching_statistics(tokens)
        active_matches: dict[tuple[int, int], int] = {}
        for text_end, (state, length) in enumerate(
            [*statistics, (ROOT, 0)], start=position
        ):
            occurrences = self._automaton.places_of_suffixes(
                state, length, self._shortest_match
            )
            for (template, end), size in active_matches.items():
                long_enough = size >= min(
                    self._catalog.min_match, self._sizes[template]
                )
                if long_enough and (template, end + 1) not in occurrences:
                    yield template, _Match(text_end, end, size)
            active_matches = occurrences

    def _summary(self, matches: dict[int, list[_Match]]) -> dict:
        phrase_matches = [
            (match.text_end - match.length, self._labels[template])
            for template, template_matches in matches.items()
            for match in template_matches
            if template < len(self._catalog.phrases)
            and match.length == self._sizes[template]
        ]
        chains = [chain for item in matches.items() for chain in self._chains(*item)]
        notices = self._notices(chains)
        starts = [start for start, _ in phrase_matches]
        base_labels = {label for _, label in phrase_matches}
        return {
            "n_base": len(phrase_matches),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base_labels)),
            "labels": ",".join(
                sorted(base_labels | {notice["label"] for notice in notices})
            ),
            "score": max(map(self._coverage, chains), default=0.0),
            "notices": notices,
        }

    def _chains(self, template: int, matches: list[_Match]) -> list[_MatchChain]:
        """Return the chain with the highest template coverage ending at each match."""
        max_gap, chains = self._catalog.max_gap, []
        for match in matches:
            best = _MatchChain(
                template, match.length, match.text_end - match.length, match
            )
            for prev in reversed(chains):
                text_step = match.text_end - prev.last.text_end
                template_step = match.template_end - prev.last.template_end
                if text_step - match.length > max_gap:
                    break
                gain = min(match.length, text_step, template_step)
                can_extend = gain > 0 and template_step - match.length <= max_gap
                if can_extend and prev.covered + gain > best.covered:
                    best = _MatchChain(
                        template, prev.covered + gain, prev.text_start, match
                    )
            chains.append(best)
        return chains

    def _notices(self, chains: list[_MatchChain]) -> list[dict]:
        catalog = self._catalog
        used_positions = set()
        notices = []
        ranked = sorted(
            chains, key=lambda c: (-self._coverage(c), -c.covered, c.text_start, c)
        )
        for chain in ranked:
            if self._coverage(chain) < catalog.min_coverage:
                break
            span = range(chain.text_start, chain.last.text_end)
            min_words = min(catalog.min_words, self._sizes[chain.template])
            if chain.covered >= min_words and used_positions.isdisjoint(span):
                used_positions.update(span)
                notices.append(
                    {
                        "label": self._labels[chain.template],
                        "first_word": span[0],
                        "last_word": span[-1],
                        "coverage": self._coverage(chain),
                    }
                )
        return sorted(notices, key=lambda notice: notice["first_word"])

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self._sizes[chain.template]

"""Detect license notices in documents by aligning the text with templates.

Alignment runs only in windows around a template's *pivots* (anchor words). Pivots are chosen so that every notice
contains one: either the template's first keyword, or more of its rare words than a notice is allowed to omit. Most
text is therefore only hashed, and words remain unique enough within a window to anchor the alignment, even in long
documents or those that repeat a license.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadtally.llm.batches import apply_text_udf, with_struct_fields
from roadtally.llm.license_templates import TEMPLATES, Template
from roadtally.llm.patience import align
from roadtally.llm.words import HashSet, TokenizedTexts, build_translation_table

MIN_COVERAGE = 0.8

# On each side of a pivot, a notice may span this multiple of the template's length, plus ``SLACK_WORDS``.
MAX_SPAN_RATIO = 1.5
SLACK_WORDS = 2

# If nothing matches, retry with the window widened by each of these word counts to allow for inserted clauses.
CLAUSE_WORDS = (8, 16, 32, 64)

# Match only ASCII letters and digits, so that curly quotes and dashes act as word separators.
LICENSE_ALPHABET = build_translation_table(rb"[0-9a-z]")

# Maps British spellings and abbreviations to the forms used in the templates.
CANONICAL_SPELLINGS = {
    b"licence": b"license",
    b"licenced": b"licensed",
    b"v": b"version",
}

NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
SCAN_RESULT_TYPE = pa.struct(
    {"license": pa.string(), "coverage": pa.float64(), "notices": pa.list_(NOTICE_TYPE)}
)


def _normalize_spellings(words: list[bytes]) -> list[bytes]:
    return [CANONICAL_SPELLINGS.get(word, word) for word in words]


class _Match(NamedTuple):
    """A match of ``aligned`` template words, spanning word indices ``first`` through ``last`` of a batch slice."""

    license: str
    aligned: int
    coverage: float
    first: int
    last: int
    is_widened: bool


@dataclass(frozen=True)
class _Pattern:
    """A tokenized template with its minimum number of aligned words (``needs``) and its pivot positions."""

    license: str
    words: list[bytes]
    key_words: frozenset[bytes]
    needs: int
    pivots: list[int]

    @classmethod
    def of(cls, template: Template, min_coverage: float) -> Self:
        words, key_words = (
            _normalize_spellings(text.encode().translate(LICENSE_ALPHABET).split())
            for text in (template.text, template.key_words)
        )
        if not words or not set(key_words) <= set(words):
            raise ValueError(
                f"A template of {template.license} needs a text that holds all its key words."
            )
        min_aligned = sum(
            count / len(words) < min_coverage for count in range(len(words) + 1)
        )
        if key_words:
            pivots = [
                position for position, word in enumerate(words) if word == key_words[0]
            ]
        else:
            rarest_first = sorted(
                range(len(words)), key=lambda i: (words.count(words[i]), -len(words[i]))
            )
            pivots = rarest_first[: len(words) - min_aligned + 1]
        return cls(template.license, words, frozenset(key_words), min_aligned, pivots)

    def _window(
        self,
        words: TokenizedTexts,
        text_id: int,
        position: int,
        pivot: int,
        padding: int,
    ) -> tuple[int, list[bytes]]:
        slack = SLACK_WORDS + padding
        start = max(
            position - int(MAX_SPAN_RATIO * pivot) - slack, words.firsts[text_id]
        )
        end = min(
            position + int(MAX_SPAN_RATIO * (len(self.words) - pivot)) + slack,
            words.firsts[text_id + 1],
        )
        return start, _normalize_spellings(words.between(start, end))

    def match(
        self, words: TokenizedTexts, text_id: int, position: int, pivot: int
    ) -> _Match | None:
        """Return the match from the narrowest matching window around a pivot occurrence, or None.

        In a widened window, a keyword counts only if adjacent to another aligned word, so that an unrelated number
        is not mistaken for a version.
        """
        nearby_words = set(
            self._window(words, text_id, position, pivot, CLAUSE_WORDS[-1])[1]
        )
        if (
            not self.key_words <= nearby_words
            or sum(word in nearby_words for word in self.words) < self.needs
        ):
            return None
        for padding in (0, *CLAUSE_WORDS):
            start, window = self._window(words, text_id, position, pivot, padding)
            aligned = {
                window_index
                for _, window_index in align(
                    self.words, window, (pivot, position - start)
                )
            }
            eligible_words = (
                window[i]
                for i in aligned
                if not padding or i - 1 in aligned or i + 1 in aligned
            )
            if len(aligned) >= self.needs and self.key_words.issubset(eligible_words):
                span = start + min(aligned), start + max(aligned)
                return _Match(
                    self.license,
                    len(aligned),
                    len(aligned) / len(self.words),
                    *span,
                    padding > 0,
                )
        return None


def _match_sort_key(match: _Match) -> tuple:
    return -match.aligned, -match.coverage, match.first, match.last, match.license


def _suppress_overlapping_matches(matches: list[_Match]) -> Iterator[_Match]:
    """Drop matches whose span is at least half covered by higher-ranked matches.

    A widened match may combine words from adjacent notices, so it is kept only if it overlaps no accepted match.
    """
    covered = set()
    for match in sorted(
        matches, key=lambda match: (match.is_widened, _match_sort_key(match))
    ):
        span = range(match.first, match.last + 1)
        if (
            covered.isdisjoint(span)
            if match.is_widened
            else 2 * len(covered.intersection(span)) < len(span)
        ):
            covered.update(span)
            yield match


class _Scanner:
    """License scanner that indexes patterns by the hashes of their pivot words, including spelling variants."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self.patterns = defaultdict(list)
        for pattern in (_Pattern.of(template, min_coverage) for template in templates):
            for pivot in pattern.pivots:
                word = pattern.words[pivot]
                spellings = [
                    word,
                    *(
                        variant
                        for variant, canonical in CANONICAL_SPELLINGS.items()
                        if canonical == word
                    ),
                ]
                for pivot_hash in (
                    TokenizedTexts.of(spellings, LICENSE_ALPHABET).hashes().tolist()
                ):
                    self.patterns[pivot_hash].append((pattern, pivot))
        self.pivots = HashSet(np.array(sorted(self.patterns), np.uint64))

    def scan(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts.to_pylist(), LICENSE_ALPHABET)
        positions, slots = self.pivots.find(words.hashes())
        text_ids = np.searchsorted(words.firsts, positions, "right") - 1
        matches_by_text = defaultdict(list)
        for position, pivot_hash, text_id in zip(
            positions.tolist(), self.pivots.members[slots].tolist(), text_ids.tolist()
        ):
            for pattern, pivot in self.patterns[pivot_hash]:
                if match := pattern.match(words, text_id, position, pivot):
                    matches_by_text[text_id].append(match)
        results = [(None, 0.0, [])] * len(texts)
        for text_id, matches in matches_by_text.items():
            ranked, offset = (
                sorted(_suppress_overlapping_matches(matches), key=_match_sort_key),
                words.origins[text_id],
            )
            notices = [
                (
                    match.license,
                    match.coverage,
                    words.starts[match.first] - offset,
                    words.ends[match.last] - offset,
                )
                for match in sorted(ranked, key=lambda match: match.first)
            ]
            results[text_id] = ranked[0].license, ranked[0].coverage, notices
        return pa.array(results, SCAN_RESULT_TYPE)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each row's full ``text`` for license notices and add the results as columns, without a shuffle.

    A notice must align with at least ``min_coverage`` of a template's words, including all its keywords. Case,
    punctuation and line breaks are ignored. Among overlapping notices, the one with the most aligned words is kept.

    Added columns (existing columns with the same names are replaced):
        notices: Each notice's license, coverage and half-open UTF-8 byte range, in document order.
        license, coverage: Taken from the notice with the most aligned words. Ties are broken by higher coverage,
            then by earlier position. Null and 0 if no notice is found, including for null or empty text.

    Duplicate rows get the same result.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            "text", _Scanner(templates, min_coverage).scan, SCAN_RESULT_TYPE
        ),
    )

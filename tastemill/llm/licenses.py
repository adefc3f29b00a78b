"""License detection in documents using an ordered table of signature rules.

Text is normalized to a sequence of words, so matching ignores case, punctuation, comment markers
and line breaks. A keyword prefilter selects the candidate rules with a single set intersection.
When detections overlap, the higher priority takes precedence, and a detection contained in another
is suppressed. For example, "CC BY-NC 4.0" is not also reported as "CC BY".
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tastemill.llm.documents import nest_rows, unnest_rows, sanitized_text
from tastemill.llm.tasks import WorkerSingleton, limit_arrow_batch_size

_SCAN_SCHEMA = """n_words long, detections array<struct<
    rule: int, label: string, first_word: long, last_word: long, confidence: double, kept: boolean
>>"""
_SECTION_PATTERN = re.compile(r"\[(\d+) ([\d.]+)\]")
_KEYWORD_PATTERN = re.compile(r"[A-Z][A-Z0-9]+")
_PATTERN_MACROS = {
    "<v>": "(?:version |ver |v ?)?",
    "<gap>": "(?:[^ ]+ ){0,12}?",
    "license": "licen[cs]e",
}
# Lowercase A-Z and replace non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


class Signature(NamedTuple):
    """A regex rule over space-separated words. Every match must contain one of `keywords`."""

    label: str
    pattern: str
    keywords: frozenset[str]
    priority: int
    confidence: float


def parse_signatures(rules_text: str) -> list[Signature]:
    """Parse signature rules in the format described in `license_rules.txt`."""
    signatures, section_settings = [], None
    for line in rules_text.splitlines():
        if section := _SECTION_PATTERN.match(line):
            section_settings = int(section[1]), float(section[2])
        elif line.strip() and not line.startswith("#"):
            label, pattern = line.split(maxsplit=1)
            keywords = {word.lower() for word in _KEYWORD_PATTERN.findall(pattern)}
            if not keywords or section_settings is None:
                raise ValueError(
                    f"a rule needs a section and a keyword in capitals: {line}"
                )
            keywords |= {word.replace("license", "licence") for word in keywords}
            pattern = _KEYWORD_PATTERN.sub(lambda match: match[0].lower(), pattern)
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            signatures.append(
                Signature(label, pattern, frozenset(keywords), *section_settings)
            )
    return signatures


def load_default_signatures() -> list[Signature]:
    """Load the signature rules bundled with the library."""
    rules_file = resources.files(__package__) / "license_rules.txt"
    return parse_signatures(rules_file.read_text("utf-8"))


def build_phrase_signature(label: str, phrase: str, priority: int = 40) -> Signature:
    """Build an exact-phrase rule. The default priority is that of a bare license name."""
    words = [
        word.decode()
        for word in phrase.encode().translate(_NORMALIZATION_TABLE).split()
    ]
    return Signature(
        label, " ".join(words), frozenset([max(words, key=len)]), priority, 0.8
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Detect licenses and add `n_words`, `detections`, `licenses` and `license_score`.

    Each detection has a `rule` (its index in `signatures`), a `label`, zero-based `first_word` and
    `last_word` positions, a `confidence`, and a `kept` flag that is false if it was suppressed.
    `licenses` holds the sorted labels of kept detections, and the score is their highest
    confidence, or 0 if there are none.

    Null or empty text yields no words or detections. Rows are scanned independently, without a
    shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    rules = load_default_signatures() if signatures is None else signatures
    scanner = WorkerSingleton(
        docs.sparkSession, _Scanner, [tuple(rule) for rule in rules]
    )
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.get().scan(text.as_py()) for text in texts], arrow_type
        )

    kept = F.filter("scan.detections", lambda detection: detection["kept"])
    output_columns = {
        "n_words": F.col("scan.n_words"),
        "detections": F.col("scan.detections"),
        "licenses": distinct_labels(kept),
        "license_score": F.coalesce(F.array_max(kept["confidence"]), F.lit(0.0)),
    }
    return unnest_rows(
        nest_rows(docs, scan=scan_batch(sanitized_text().cast("binary"))),
        output_columns,
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted distinct labels of an array of detections."""
    return F.sort_array(F.array_distinct(detections["label"]))


class _Match(NamedTuple):
    rule: int
    label: str
    first: int
    last: int


class _Scanner:
    def __init__(self, rules: Iterable[tuple]) -> None:
        self._rules = [Signature(*rule) for rule in rules]
        self._patterns = [
            re.compile(f" (?:{r.pattern})(?= )".encode()) for r in self._rules
        ]
        self._gates = defaultdict(set)
        for rule_idx, rule in enumerate(self._rules):
            for keyword in rule.keywords:
                self._gates[keyword.encode()].add(rule_idx)
        self._keywords = frozenset(self._gates)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidates = {
            i for word in self._keywords.intersection(words) for i in self._gates[word]
        }
        normalized = b" ".join([b"", *words, b""]) if candidates else b""
        matches = [match for i in candidates for match in self._matches(i, normalized)]
        kept = self._unsuppressed(matches)
        matches.sort(key=lambda match: (match.first, match.rule))
        return len(words), [
            (*m, self._rules[m.rule].confidence, m in kept) for m in matches
        ]

    def _matches(self, rule_idx: int, normalized: bytes) -> Iterator[_Match]:
        label = self._rules[rule_idx].label.encode()
        first = 0
        offset = 0
        match = self._patterns[rule_idx].search(normalized)
        while match:
            first = first + normalized.count(b" ", offset, match.start())
            offset = match.start()
            last = first + match[0].count(b" ") - 1
            yield _Match(rule_idx, match.expand(label).decode(), first, last)
            match = self._patterns[rule_idx].search(normalized, offset + 1)

    def _unsuppressed(self, matches: list[_Match]) -> set[_Match]:
        """Greedily accept matches by priority, length and rule order, skipping suppressed ones."""

        def priority(match: _Match) -> int:
            return self._rules[match.rule].priority

        def suppresses(accepted: _Match, match: _Match) -> bool:
            contains = accepted.first <= match.first and match.last <= accepted.last
            return contains or priority(accepted) > priority(match)

        kept, kept_by_pos = set(), defaultdict(list)
        for match in sorted(
            matches, key=lambda m: (-priority(m), m.first - m.last, m.rule)
        ):
            positions = range(match.first, match.last + 1)
            if not any(
                suppresses(other, match)
                for pos in positions
                for other in kept_by_pos[pos]
            ):
                kept.add(match)
                for pos in positions:
                    kept_by_pos[pos].append(match)
        return kept

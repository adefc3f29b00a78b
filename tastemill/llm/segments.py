"""Detection of all maximal-scoring segments in a text, given per-word scores."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate, compress, count

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tastemill.llm.tasks import limit_arrow_batch_size

_WORD_PATTERN = re.compile(r"(\w+)")
_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Positive log-odds for indicative words, and a negative `background` score for all others."""

    log_odds: Mapping[str, float]
    background: float


def extract_words(text: str) -> list[str]:
    """Split text into lowercase runs of letters, digits and underscores."""
    return _WORD_PATTERN.findall(_lower_preserving_offsets(text))


def scan_segments(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    """Return a struct of `n_words` and the maximal `segments`, each with its summed `log_odds`.

    `start` and `end` are zero-based code point offsets, end-exclusive. The text must not be null.
    """
    limit_arrow_batch_size(spark)
    log_odds_bc = spark.sparkContext.broadcast(dict(lexicon.log_odds))
    background = lexicon.background
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def segments(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(t.as_py(), log_odds_bc.value, background) for t in texts],
            arrow_type,
        )

    return segments(text)


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of each maximal segment, in linear time.

    `hits` are (position, positive score) pairs in ascending position order. All other positions
    score `background`. Uses the Ruzzo-Tompa algorithm (1999): each candidate stores the cumulative
    score before and after it, and a link to the nearest earlier candidate with a lower start score.
    """
    candidates: list[tuple[float, float, int, int, int]] = []
    total, prev_pos = 0.0, -1
    for pos, score in hits:
        low = total + (pos - prev_pos - 1) * background
        total, prev_pos, first, link = low + score, pos, pos, len(candidates) - 1
        while True:
            while link >= 0 and candidates[link][0] >= low:
                link = candidates[link][4]
            if link < 0 or candidates[link][1] >= total:
                break
            merge_idx = link
            low, _, first, _, link = candidates[merge_idx]
            del candidates[merge_idx:]
        candidates.append((low, total, first, pos, link))
    return [(first, last, high - low) for low, high, first, last, _ in candidates]


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase text, preserving code point offsets. Only U+0130 would otherwise expand to two."""
    return text.replace("İ", "I").lower()


def _scan_text(
    text: str, log_odds: Mapping[str, float], background: float
) -> tuple[int, list[tuple]]:
    parts = _WORD_PATTERN.split(_lower_preserving_offsets(text))
    words = parts[1::2]
    positions = compress(count(), map(log_odds.__contains__, words))
    segments = find_maximal_segments(
        ((pos, log_odds[words[pos]]) for pos in positions), background
    )
    ends = list(accumulate(map(len, parts))) if segments else []
    spans = [
        (ends[2 * first], ends[2 * last + 1], score) for first, last, score in segments
    ]
    return len(words), spans

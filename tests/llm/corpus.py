"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemill.llm.tokenizing import resolve_tokenizer_path
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grubwit", "snarkle", "dolthop", "vexnoggin"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "Trailing space ",
    "trailing  spaces  ",
    "\n\nLeading breaks,\n \n  mixed\t\tblanks.\r\n",
    "It's don't we're THEY'LL 'quoted' x's.'s",
    "no\xa0break \xa0 thin space 　wide \x85next line \x1c\x1f",
    "café café ́alone İstanbul ΟΔΟΣ straße ǅ ﬁ ①",
    "漢字かな交じり文、句読点。 한국어 🙂👩‍👩‍👧 \U0010ffff",
    "a <|endoftext|>b  <|endoftext|>\xa0 <|startoftext|> <s> </s> <unk> <0x41> </w> ▁mark▁",
    "\x00nul\x00 1234567 3.14,15 !!!...??? a.b,c;d:e!f?g",
    "a" * 3000,
    " " * 200 + "x" + "\n" * 70,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key name rank lot digest hash draw share epochs threshold source_key scan first n_rows "
    "label id day host path entry family wins count fingerprint toxic _salt _slices _row a.b"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate text from random syllables, with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "de",
        "ki",
        "lo",
        "mu",
        "ne",
        "ra",
        "si",
        "to",
        "vé",
        "zu",
        "an",
        "or",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3))))
        for _ in range(n_words)
    )


def insulting(seed: int, n_words: int) -> str:
    """Generate text in which about one word in fifty is an insult."""
    words = prose(seed, n_words).split()
    rng = random.Random(seed)
    for index in rng.sample(range(n_words), 2 + n_words // 50):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, a very long text, null and extreme ids, and duplicates."""
    sources = ["web", None, "", "Books", "émoi"]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 40_000),
        prose(2, 300),
        prose(2, 300),
        prose(3, 900),
    ]
    rows = [(7 * n - 20, text, sources[n % 5]) for n, text in enumerate(texts)]
    extreme_id_rows = [
        (2**63 - 1, prose(4, 50), "web"),
        (1 - 2**63, prose(5, 50), "web"),
    ]
    null_id_rows = [
        (None, prose(6, 60), "web"),
        (None, prose(3, 900), None),
        (None, None, None),
    ]
    return [
        *rows,
        *extreme_id_rows,
        *null_id_rows,
        rows[5],
        rows[5],
        rows[-1],
        (rows[4][0], "same id", "web"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from (id, text, source) rows."""
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return documents(spark, [(n, text, "web") for n, text in enumerate(texts)])


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' column names, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@cache
def library_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token ids that the `tokenizers` library produces for the full text."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: Iterable[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return b"".join(struct.pack("<I", id_) for id_ in ids)


def validate_sequences(packed, config):
    """Check offsets and capacity limits, and return the chunk lengths of each sequence."""
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    for lengths in sequences.values():
        used = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(
            amount <= capacity for amount, capacity in zip(used, config.capacities)
        )
    return list(sequences.values())


def expected_pieces(doc_id, text):
    """Yield (doc id, chunk index, start, length, checksum) per chunk, remainder first."""
    ids = [*reference_token_ids("byte_bpe_50k.json", text), 0]
    ends = list(range(len(ids), 0, -2048))[::-1]
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, chunk_index, start, end - start, zlib.crc32(
            ids_to_bytes(ids[start:end])
        )

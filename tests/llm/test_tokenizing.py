"""Tests for token ids and token counts against the reference tokenizer libraries."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tastemill.llm import queries
from tastemill.llm.tasks import WordCache
from tastemill.llm.token_counts import count_merges, with_token_counts
from tastemill.llm.tokenizing import WordBoundaries, tokenize, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ids_to_bytes,
    reference_token_ids,
    numbered,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag, get_physical_plan

BYTE_LEVEL_TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def random_text_rows() -> list[tuple]:
    """Generate random texts that exercise word boundaries, plus words covering many code points."""
    fragments = [
        *" \n\n  \t\r.,;:!?'\"<|>1aAéß\xa0 ́漢🙂▁",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(3000)]
    texts += [f" {char} A{char} {char}{char}z" for char in map(chr, range(0x500))]
    return [(n, text, None) for n, text in enumerate(texts)]


def reference_token_counts(name: str, texts: list[str | None]) -> list[int]:
    if name != SENTENCEPIECE_MODEL:
        return [len(reference_token_ids(name, text)) for text in texts]
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
    return [len(tokenizer.encode(text or "")) for text in texts]


@pytest.mark.parametrize("name", BYTE_LEVEL_TOKENIZERS)
def test_token_ids_match_reference_on_full_texts(spark, name):
    rows = make_edge_case_rows() + random_text_rows()
    docs = with_conflicting_columns(documents(spark, rows), "ids")
    assert WordBoundaries(
        json.loads(Path(resolve_tokenizer_path(name)).read_text())
    ).is_safe
    assert bag(tokenize(docs, resolve_tokenizer_path(name), end_id=7)) == bag(
        (doc_id, ids_to_bytes([*reference_token_ids(name, text), 7]))
        for doc_id, text, _ in rows
    )


def test_unrecognized_tokenizer_encodes_full_texts_without_truncation(spark, tmp_path):
    spec = json.loads(
        Path(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZERS[0])).read_text()
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    assert not WordBoundaries(spec).is_safe
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    expected = [
        (n, ids_to_bytes([*tokenizer.encode(t or "").ids, 0]))
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ]
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    actual = tokenize(
        numbered(spark, EDGE_CASE_TEXTS), str(tmp_path / "prefixed.json"), end_id=0
    )
    assert bag(actual) == bag(expected)


def test_invalid_utf8_is_tokenized_as_replacement_characters(spark):
    # The text is corrupted on purpose for this test.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").alias("text")
    )
    actual = (
        tokenize(docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZERS[0]), end_id=0)
        .first()
        .ids
    )
    assert actual == ids_to_bytes(
        [*reference_token_ids(BYTE_LEVEL_TOKENIZERS[0], "a�b"), 0]
    )


@pytest.mark.parametrize("name", [*BYTE_LEVEL_TOKENIZERS, SENTENCEPIECE_MODEL])
def test_token_counts_match_reference(spark, name):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + random_text_rows()), "n_tokens"
    )
    counts_df = with_token_counts(docs, resolve_tokenizer_path(name))
    rows = counts_df.collect()
    assert bag(counts_df.drop("n_tokens")) == bag(docs.drop("n_tokens"))
    assert [row.n_tokens for row in rows] == reference_token_counts(
        name, [row.text for row in rows]
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges(list("abcd"), {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges(list("abcd"), {"bc": 3, "ab": 1, "cd": 2, "abcd": 4}) == 3
    assert count_merges(list("aaab"), {"aa": 0, "ab": 1}) == 2
    assert count_merges([], {}) == count_merges(["a"], {"a": 0}) == 0


def test_rejects_unsupported_tokenizer_models(spark, tmp_path):
    spec = json.loads(
        Path(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZERS[0])).read_text()
    )
    spec["pre_tokenizer"] = {"type": "Whitespace"}
    (tmp_path / "words.json").write_text(json.dumps(spec))
    for path in (
        str(tmp_path / "words.json"),
        resolve_tokenizer_path("byte_bpe_50k.tiktoken"),
    ):
        with pytest.raises(ValueError):
            with_token_counts(numbered(spark, ["a"]), path)


@pytest.mark.parametrize(("max_bytes", "remembers"), [(2**22, True), (64, False)])
def test_word_cache_is_correct_with_and_without_hash_collisions(max_bytes, remembers):
    miss_counts = []
    cache = WordCache(
        lambda misses: miss_counts.append(len(misses)) or pc.binary_reverse(misses),
        max_bytes,
    )
    words = [b"%d" % n * (n % 9) for n in range(100)] * 2
    for _ in range(3):
        assert cache(pa.array(words).dictionary_encode()).to_pylist() == [
            w[::-1] for w in words
        ]
    assert (miss_counts[-1] == 0) == remembers


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    assert (
        tokenize(
            docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZERS[0]), end_id=0
        ).collect()
        == []
    )
    assert (
        with_token_counts(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL)).collect()
        == []
    )


def test_handles_batch_of_only_null_or_empty_texts(spark):
    docs = numbered(spark, [None, ""] * 3)
    tokens = tokenize(docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZERS[1]), end_id=1)
    assert [row.ids for row in tokens.collect()] == [ids_to_bytes([1])] * 6
    counts_df = with_token_counts(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    assert [row.n_tokens for row in counts_df.collect()] == [0] * 6


def test_token_count_report_covers_corpus_without_shuffle(spark, small_dir):
    docs = read_table_rows(small_dir)
    counts = reference_token_counts(SENTENCEPIECE_MODEL, [doc["text"] for doc in docs])
    report = queries.token_count_report(spark, small_dir)
    assert "Exchange" not in get_physical_plan(report)
    assert bag(report) == bag(
        (doc["doc_id"], len(doc["text"].encode()), n, n > 4096)
        for doc, n in zip(docs, counts)
    )

"""Predefined corpus queries. Each takes a session and a data directory and returns a DataFrame.

The directory contains `documents.parquet` (`doc_id`, `text`, `source`) and, for toxicity,
`labels.parquet` (`doc_id`, `toxic`). Tokenizer files are loaded from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.documents import DOC_ID, SOURCE, TEXT, sanitized_text, word_count
from tastemill.llm.exact_dedup import find_exact_duplicates
from tastemill.llm.licenses import (
    distinct_labels,
    build_phrase_signature,
    scan_licenses,
    load_default_signatures,
)
from tastemill.llm.mixing import Mixture, plan_mixture
from tastemill.llm.packing import PackingConfig, chunk_documents, pack_chunks
from tastemill.llm.pivots import FINGERPRINT
from tastemill.llm.simhash import SimHashConfig, find_near_duplicates
from tastemill.llm.token_counts import with_token_counts
from tastemill.llm.token_files import read_token_files, write_token_files
from tastemill.llm.tokenizing import IDS, tokenize, resolve_tokenizer_path
from tastemill.llm.toxicity import ToxicityModel, fit_toxicity
from tastemill.scratch import new_scratch_path, staged
from tastemill.sources.datasets import dataset_path

NEAR_DEDUP_CONFIG = SimHashConfig(shingle_words=3, max_distance=2, seed=42)
PACKING_CONFIG = PackingConfig(tokens=2048)
CONTEXT_TOKENS = 4096
# License phrases by label. Every mention is counted, including suppressed ones.
BASE_LICENSE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents dataset from `data_dir`, with all columns."""
    return spark.read.parquet(dataset_path(data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return F.crc32(F.col(DOC_ID).cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` with the labels in `data_dir`, excluding holdout labels."""
    labels = docs.sparkSession.read.parquet(dataset_path(data_dir, "labels"))
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def plan_default_mixture(docs: DataFrame, size: Column) -> Mixture:
    """Plan a mixture of 1.5x the corpus size, with cyclic weights 3, 1, 2 and a two-epoch cap."""
    return plan_mixture(docs, size, weights=(3, 1, 2), shares=[1.5], max_epochs=2)


def build_sequence_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, each with `ids` and their checksum."""
    tokens = tokenize(docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return chunk_documents(tokens, PACKING_CONFIG).withColumn("ids_crc32", F.crc32(IDS))


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's sequence and offset."""
    return pack_chunks(
        build_sequence_chunks(read_documents(spark, data_dir)).drop(IDS), PACKING_CONFIG
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Huffman-coded token files, then read them back and list each one."""
    output_dir = new_scratch_path(spark, "token-files")
    docs = read_documents(spark, data_dir)
    write_token_files(
        tokenize(docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1),
        output_dir,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32(IDS))
        .drop(IDS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mixture."""
    size = word_count(sanitized_text()).alias("size")
    doc_sizes = staged(read_documents(spark, data_dir).select(DOC_ID, SOURCE, size))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mixed = plan_default_mixture(doc_sizes, F.col("size")).with_copies(doc_sizes)
    return mixed.select(
        DOC_ID, "size", "source_size", "target", sampled_words, "copies", SOURCE
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's mentions of four common licenses, along with all detected licenses."""
    base_rules = [
        build_phrase_signature(label, phrase)
        for label, phrase in BASE_LICENSE_PHRASES.items()
    ]
    docs = read_documents(spark, data_dir).select(DOC_ID, TEXT)
    scanned = scan_licenses(docs, base_rules + load_default_signatures())
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"] < len(base_rules)
    )
    return scanned.select(
        DOC_ID,
        "n_words",
        F.array_size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        F.array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(distinct_labels(base_matches), "licenses")), ","
        ).alias("labels"),
        F.col("license_score").alias("score"),
        F.array_join("licenses", ",").alias("resolved_labels"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW same AS (PARTITION BY text_sha256)"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir), NEAR_DEDUP_CONFIG)
    return groups.withColumn(FINGERPRINT, F.lower(F.lpad(F.hex(FINGERPRINT), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and number of toxic passages."""
    docs = read_documents(spark, data_dir).select(DOC_ID, TEXT)
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        DOC_ID,
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_size("passages").alias("n_passages"),
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds a 4,096-token context."""
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(sanitized_text())
    )
    return with_token_counts(
        docs, resolve_tokenizer_path("piece_bpe_32k.model")
    ).select(
        DOC_ID,
        F.col("n_bytes").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )

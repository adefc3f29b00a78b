"""Pipeline that converts raw documents into packed training sequences.

Removes toxic documents, exact duplicates and near duplicates, in that order. The remaining
documents are resampled to the target source weights and packed. Every stage except the last
returns unmodified rows from its input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm import queries
from tastemill.llm.documents import sanitized_text, word_count
from tastemill.llm.exact_dedup import drop_exact_duplicates
from tastemill.llm.packing import assemble_sequences, pack_chunks
from tastemill.llm.simhash import drop_near_duplicates
from tastemill.scratch import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `sf_dir` labels. Keep null and empty texts."""
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the lowest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs, queries.NEAR_DEDUP_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. A document appears at most twice, with the same id."""
    return queries.plan_default_mixture(docs, word_count(sanitized_text())).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk with its token ids and packed position. Duplicate rows are each packed."""
    return pack_chunks(queries.build_sequence_chunks(docs), queries.PACKING_CONFIG)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging each result in the shared directory."""
    df = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = staged(stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(
        run(SparkSession.builder.getOrCreate(), options.data)
    ).write.parquet(options.output)

"""End-to-end tests from documents to packed sequences. The insults are made-up words."""

from __future__ import annotations

import corpus_pipeline
from tastemill.llm.packing import PackingConfig
from tastemill.scratch import staged
from tests.llm.corpus import (
    LABELS_SCHEMA,
    validate_sequences,
    documents,
    expected_pieces,
    insulting,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import bag, create_df


def write_data_dir(spark, data_dir, rows, labels):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(1000 + n, prose(100 + n, 60 + n), f"site{n % 4}") for n in range(400)]
    toxic = [(2000 + n, insulting(n, 100 + n), "site0") for n in range(80)]
    duplicates = [
        (3000 + n, clean[0][1].replace(" ", "\n", n), "site1") for n in range(250)
    ]
    near_duplicates = [
        (4000 + n, clean[n][1].upper().replace("É", "é"), "site2") for n in range(9)
    ]
    labels = [(row[0], 0) for row in clean] + [(row[0], 1) for row in toxic[:60]]
    rows = [*make_edge_case_rows(), *clean, *toxic, *duplicates, *near_duplicates]
    data_dir = write_data_dir(spark, tmp_path, rows, labels)

    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(staged(stage(spark, tables[-1], data_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    non_toxic, exact_deduped, near_deduped, mixed = (
        bag(row[:3] for row in t.collect()) for t in tables[1:-1]
    )

    assert non_toxic == bag(rows) - bag(toxic)
    assert (
        bag(clean + near_duplicates)
        <= exact_deduped
        <= bag(set(non_toxic) - set(duplicates))
    )
    assert bag(clean) <= near_deduped <= exact_deduped - bag(near_duplicates)
    assert mixed <= near_deduped + near_deduped and 2 in mixed.values()
    chunks = tables[-1].filter("crc32(ids) = ids_crc32").drop("ids").collect()
    validate_sequences(chunks, PackingConfig())
    assert bag(row[:5] for row in chunks) == bag(
        chunk
        for doc_id, text, _ in mixed.elements()
        for chunk in expected_pieces(doc_id, text)
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
    assert packed.collect() == [] and "sequence_id" in packed.columns

"""Tests for dataset schema validation and the shared checkpoint directory."""

from __future__ import annotations

import gzip
import itertools
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tastemill import scratch
from tastemill.schemas import RATINGS, SchemaError
from tastemill.sources.datasets import read_dataset
from tests.support import create_ratings_df

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": 1000}


def test_read_dataset_validates_declared_schema(spark, tmp_path):
    def write_and_read(name, *columns):
        df = spark.range(1).selectExpr(*columns)
        df.write.parquet(f"{tmp_path}/{name}/stored_ratings.parquet")
        return read_dataset(spark, f"{tmp_path}/{name}", "stored_ratings")

    assert (
        write_and_read(
            "narrow", "3 AS score", "2 AS anime_id", "1 AS user_id", "id"
        ).schema
        == RATINGS
    )
    with pytest.raises(SchemaError, match="lacks the columns"):
        write_and_read("short", "1 AS user_id")
    with pytest.raises(SchemaError, match="score"):
        write_and_read("wide", "1 AS user_id", "2 AS anime_id", "id AS score")


@pytest.fixture
def tables(spark):
    return {"ratings": create_ratings_df(spark, [(1, 7, 4), (1, 8, 9)])}


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_uri = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or scratch.get_checkpoint_dir(spark)
    checkpoint_dir = urlparse(checkpoint_uri).path
    assert all(
        checkpoint_dir in file for file in scratch.staged(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

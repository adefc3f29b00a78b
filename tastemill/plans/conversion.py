"""Conversion of a file to a table that uses the five portable storage types."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tastemill.operators.storage import to_storage_types
from tastemill.schemas import FILE_POS
from tastemill.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)


def convert_and_write(df: DataFrame, warehouse: Warehouse, table: str) -> int:
    """Cast to storage types, overwrite `table`, and return the number of rows that overflowed.

    Overflowing rows are quarantined unchanged in `<table>_misfits`. `file_pos` identifies a row and
    is not cast.
    """
    valid_df, overflow_df = to_storage_types(df, FILE_POS)
    quarantine_table = f"{table}_misfits"
    warehouse.replace(quarantine_table, overflow_df)
    warehouse.replace(table, valid_df)
    n_overflow = warehouse.read(quarantine_table).count()
    if n_overflow:
        _LOG.warning(
            "%d rows hold numbers beyond 32 bits and went to %s",
            n_overflow,
            quarantine_table,
        )
    return n_overflow

"""Rows that share a key, found in one sorted pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sharing(rows: DataFrame, key: str) -> DataFrame:
    """The distinct rows whose ``key`` occurs in two or more of them, and a few others.

    Rows are sorted once over range partitions and compared with their neighbours,
    so a frequent key is spread over several tasks.  The first and last row of each
    partition always stay, as their neighbours are elsewhere.  Columns are numbers
    or booleans without nulls.
    """
    order = [key, *(c for c in rows.columns if c != key)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, stays = None, True
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            new = np.zeros(table.num_rows, bool)
            new[0] = True
            for name in order:
                value = table.column(name).to_numpy()
                new[1:] |= value[1:] != value[:-1]
            table = table.filter(pa.array(new)).combine_chunks()
            value = table.column(key).to_numpy()
            same = value[1:] == value[:-1]
            keep = np.append(same, False)
            keep[1:] |= same
            keep[0] |= stays
            last = table.num_rows - 1
            held, stays = table.slice(last).to_batches()[0], keep[last]
            yield from table.slice(0, last).filter(pa.array(keep[:last])).to_batches()
        if held is not None:
            yield held

    return rows.select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(scan, rows.select(order).schema)

"""Write the raw logs with typed columns, one output per export file."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if

from riskloom.features.events import prepare
from riskloom.functions.parsing import parse_time
from riskloom.operators.lookup import lookup_join
from riskloom.schema import EVENT_KEY, EVENT_TIME, LOG_SCHEMA, check_schema
from riskloom.session import run_concurrently
from riskloom.sources.logs import union_logs
from riskloom.sources.scratch import materialize
from riskloom.sources.store import OUTPUT_COL, Store

_FILE_KEYS = ["split", "file_no"]
# Cap the work units, because each one scans the whole log when its files are mixed in one table.
_MAX_UNITS_PER_LOG = 16


def list_stored_files(store: Store, split: str) -> dict[int, str]:
    """Map a log's file numbers to the names of its completed outputs, such as ``train_2``."""
    name_parts = (name.rpartition("_") for name in store.names)
    file_numbers = sorted(
        int(file_no) for prefix, _, file_no in name_parts if prefix == split
    )
    return {file_no: f"{split}_{file_no}" for file_no in file_numbers}


def group_files(files: Sequence[int]) -> list[Sequence[int]]:
    """Split a log's files into work units: one per file, or consecutive batches if over the cap."""
    batch_size = math.ceil(len(files) / _MAX_UNITS_PER_LOG) or 1
    return [
        files[start : start + batch_size] for start in range(0, len(files), batch_size)
    ]


def write_work_unit(store: Store, rows: DataFrame, output_names: Sequence[str]) -> None:
    """Write and commit a work unit. Every row's ``OUTPUT_COL`` must be in ``output_names``.

    A partitioned write makes Spark sort the rows, so a single output is written unpartitioned.
    """
    if len(output_names) == 1:
        store.save({output_names[0]: rows.drop(OUTPUT_COL)})
    else:
        store.commit(store.write_divided(rows, expected=output_names))


def prepare_files(store: Store, logs: Mapping[str, DataFrame]) -> None:
    """Validate the raw log schemas, then prepare and write every export file not yet stored.

    Files are written concurrently, and each is committed as soon as it is complete.
    """
    pending_df = _pending_rows(store, logs)
    missing = sorted(pending_df.select(*_FILE_KEYS).distinct().collect())
    prepared_df = prepare(pending_df)

    def write_files(split: str, files: Sequence[int]) -> None:
        unit_df = prepared_df.filter(
            (col("split") == split) & col("file_no").isin(files)
        )
        write_work_unit(store, unit_df, [f"{split}_{file}" for file in files])

    work_units = [
        partial(write_files, split, files)
        for split in logs
        for files in group_files(
            [file for file_split, file in missing if file_split == split]
        )
    ]
    run_concurrently(store.spark, *work_units)


def load_valid_files(store: Store, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Load only files whose timestamps are all parseable or null, and report on all files."""
    raw_time = col(EVENT_TIME)
    is_malformed = raw_time.isNotNull() & parse_time(raw_time).isNull()
    by_file = union_logs(logs).groupBy(*_FILE_KEYS)
    counts_df = by_file.agg(
        count("*").alias("n_rows"), count_if(is_malformed).alias("n_bad")
    )
    file_stats = materialize(
        counts_df.withColumn("accepted", col("n_bad") == 0), "files"
    )

    pending_df = _pending_rows(store, logs)
    flagged_df = lookup_join(
        pending_df, file_stats, _FILE_KEYS, weight="n_rows", spread_by=EVENT_KEY
    )
    accepted_df = prepare(flagged_df.filter("accepted").select(*pending_df.columns))
    store.commit(store.write_divided(accepted_df))

    load_stats_df = (
        store.read(empty=accepted_df.schema)
        .groupBy(*_FILE_KEYS)
        .agg(
            count("*").alias("n_loaded"),
            F.min(EVENT_TIME).alias("first_time"),
            F.max(EVENT_TIME).alias("last_time"),
        )
    )
    return file_stats.rows.join(load_stats_df, _FILE_KEYS, "left").fillna(
        0, ["n_loaded"]
    )


def write_sorted(
    store: Store, events: DataFrame, tiebreak: Sequence[Column] = ()
) -> None:
    """Write one output per file, sorted by customer and time across its part files in name order.

    The sort uses range partitioning, so a high-volume customer spans many tasks. A ``tiebreak``
    that differs between duplicate rows spreads those across partitions too.
    """
    output_df = name_outputs_by_file(events)
    sorted_df = output_df.sort(
        OUTPUT_COL, "customer_id", EVENT_TIME, "event_id", *tiebreak
    )
    store.commit(store.write_divided(sorted_df))


def name_outputs_by_file(rows: DataFrame) -> DataFrame:
    """Set ``OUTPUT_COL`` to ``file_no`` for the rows of a single log."""
    return rows.withColumn(OUTPUT_COL, col("file_no").cast("string"))


def _pending_rows(store: Store, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw rows of files not yet stored. The filter is pushed down to the scans."""
    pending_logs = {
        split: check_schema(log, LOG_SCHEMA, split).filter(
            ~col("file_no").isin(list(list_stored_files(store, split)))
        )
        for split, log in logs.items()
    }
    return union_logs(pending_logs).withColumn(OUTPUT_COL, concat_ws("_", *_FILE_KEYS))

"""Merge late-arriving or corrected labels into a finished feature run.

The 75 label-free features are unaffected, so only the targets, the encoder and the two final tables
are updated. The final tables are written last, in a single commit: readers see the previous
versions until then, and an interrupted merge is completed by the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from riskloom.features.events import filter_labelled
from riskloom.operators.lookup import lookup_join
from riskloom.operators.stored_order import scan_in_order
from riskloom.plans.feature_run import FeatureTables, open_finished_run, with_encodings
from riskloom.plans.model_stores import store_target_encoder
from riskloom.schema import EVENT_KEY, EVENT_TIME, LABEL_SCHEMA, check_schema
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize, scratch_scope
from riskloom.sources.sizes import MeasuredTable, TableSize, size_aggregates
from riskloom.sources.store import Store


def merge_labels(labels: DataFrame, run_dir: str) -> FeatureTables:
    """Merge labels into the run in ``run_dir``, with the same result as a full rebuild.

    Each event keeps its maximum target, so the merge is idempotent. Labels without a matching event
    are ignored. The raw logs are not read.
    """
    spark = labels.sparkSession
    stores = open_finished_run(spark, run_dir)
    feature_store = stores["train_features"]
    matrix_store = stores["matrix"]
    with scratch_scope(spark):
        _update_targets(feature_store, check_schema(labels, LABEL_SCHEMA, "labels"))
    if not matrix_store.has_loaded("train_features", feature_store.version):
        labelled_df = feature_store.read().filter("target IS NOT NULL")
        encoder = store_target_encoder(stores["encoder"], labelled_df)
        encode = partial(with_encodings, encoder=encoder)
        tables = {
            "train": encode(labelled_df),
            "test": _update_sorted_table(
                matrix_store.read("test"), encode, encoder.fits_broadcast
            ),
        }
        matrix_store.save(tables, loads={"train_features": feature_store.version})
    return FeatureTables(matrix_store.location("train"), matrix_store.location("test"))


def _update_targets(feature_store: Store, labels: DataFrame) -> None:
    """Rewrite files with new or increased targets. Change detection reads only four columns."""
    current_df = feature_store.read().select(
        *EVENT_KEY, "file_no", col("target").alias("stored")
    )
    changed_df = filter_labelled(current_df, labels).filter(
        "stored IS NULL OR target > stored"
    )
    keys = [*EVENT_KEY, "file_no"]
    changes = materialize(
        changed_df.groupBy(*keys).agg(F.max("target").alias("_risen")), "changes"
    )
    sizes_df = changes.rows.groupBy("file_no").agg(
        *size_aggregates(changes.rows.drop("file_no"))
    )

    def rewrite_file(file_no: int, *size_stats: int) -> None:
        file_changes_df = changes.rows.filter(col("file_no") == file_no).drop("file_no")
        lookup = MeasuredTable(file_changes_df, TableSize(*size_stats))

        def apply_changes(df: DataFrame) -> DataFrame:
            joined_df = lookup_join(df, lookup, EVENT_KEY)
            return joined_df.withColumn("target", coalesce("_risen", "target")).select(
                *df.columns
            )

        feature_store.save(
            {
                str(file_no): _update_sorted_table(
                    feature_store.read(str(file_no)),
                    apply_changes,
                    lookup.fits_broadcast,
                )
            }
        )

    run_concurrently(
        feature_store.spark,
        *(partial(rewrite_file, *row) for row in sorted(sizes_df.collect())),
    )


def _update_sorted_table(
    stored_df: DataFrame,
    update: Callable[[DataFrame], DataFrame],
    preserves_order: bool,
) -> DataFrame:
    """Apply ``update`` to a sorted table, re-sorting only if row order cannot be preserved."""
    if preserves_order and (ordered_df := scan_in_order(stored_df)) is not None:
        return update(ordered_df)
    # Breaking ties by the original row index lets the shuffle spread duplicates across partitions.
    updated_df = update(stored_df.withColumn("_place", col("_metadata.row_index")))
    return updated_df.sort("customer_id", EVENT_TIME, "event_id", "_place").drop(
        "_place"
    )

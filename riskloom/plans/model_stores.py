"""Save and load the frequency model and the target encoder, one Parquet table per key set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.features.frequency import (
    FREQUENCY_KEYS,
    FrequencyModel,
    count_keys,
    merge_counts,
)
from riskloom.features.target import TARGET_ENCODED_COLUMNS, TargetEncoder
from riskloom.operators.families import KeySets, TableFamily, single_column_key_sets
from riskloom.sources.scratch import scratch_scope
from riskloom.sources.store import Store

PRIOR = "prior"


def find_missing_tables(store: Store, key_sets: KeySets = FREQUENCY_KEYS) -> KeySets:
    return {name: keys for name, keys in key_sets.items() if name not in store}


def load_frequency_model(
    store: Store, key_sets: KeySets = FREQUENCY_KEYS
) -> FrequencyModel:
    """Load the stored model. Raises ``LookupError`` if any of its tables is missing."""
    return FrequencyModel(_load_tables(store, key_sets))


def ensure_frequency_model(
    store: Store,
    logs: Mapping[str, DataFrame],
    key_sets: KeySets = FREQUENCY_KEYS,
    n_files: Mapping[str, int] | None = None,
) -> FrequencyModel:
    """Load the stored model, first fitting any missing tables on the prepared ``logs``.

    Raises ``ValueError`` if it was fitted on different logs or, when ``n_files`` is given, on a
    different number of files.
    """
    loads = dict(n_files or dict.fromkeys(logs, 0))
    if store.names and (
        store.loads.keys() != loads.keys() or n_files and store.loads != loads
    ):
        raise ValueError(f"The stored tables count {store.loads}, not {loads}")
    if missing := find_missing_tables(store, key_sets):
        _save_tables(store, count_keys(logs, missing), loads=store.loads or loads)
    return load_frequency_model(store, key_sets)


def merge_into_frequency_model(
    store: Store,
    source: str,
    log: DataFrame,
    batch: int = 0,
    key_sets: KeySets = FREQUENCY_KEYS,
) -> bool:
    """Merge a prepared log's counts into the model; return False if the batch was already loaded.

    Earlier logs are not reread, and all tables are updated in a single commit.
    """
    if store.has_loaded(source, batch):
        return False
    counts = count_keys({source: log}, key_sets)
    if store.names:
        counts = merge_counts(_load_tables(store, key_sets), counts)
    _save_tables(store, counts, loads={source: batch})
    return True


def load_target_encoder(
    store: Store, categories: Sequence[str] = TARGET_ENCODED_COLUMNS
) -> TargetEncoder:
    """Load the stored encoder. Raises ``LookupError`` if any of its tables is missing."""
    return TargetEncoder(_load_tables(store, single_column_key_sets(categories)))


def ensure_target_encoder(
    store: Store,
    labelled_df: DataFrame,
    categories: Sequence[str] = TARGET_ENCODED_COLUMNS,
) -> TargetEncoder:
    """Load the stored encoder, first fitting and saving it if any table is missing."""
    if find_missing_tables(store, single_column_key_sets(categories)):
        return store_target_encoder(store, labelled_df, categories)
    return load_target_encoder(store, categories)


def store_target_encoder(
    store: Store,
    labelled_df: DataFrame,
    categories: Sequence[str] = TARGET_ENCODED_COLUMNS,
) -> TargetEncoder:
    """Fit an encoder and save it with its prior, overwriting any existing encoder."""
    with scratch_scope(store.spark):
        counts = TargetEncoder.fit(labelled_df, categories).counts
        tables = {name: counts.table(name) for name in categories}
        fraud_rate = F.sum("n_fraud") / F.sum("n_labelled")
        store.save(tables | {PRIOR: tables[categories[0]].agg(fraud_rate.alias(PRIOR))})
    return load_target_encoder(store, categories)


def _load_tables(store: Store, key_sets: KeySets) -> TableFamily:
    if missing := find_missing_tables(store, key_sets):
        raise LookupError(f"{store.path} lacks the tables {', '.join(missing)}")
    return TableFamily.from_tables(
        key_sets, {name: store.read(name) for name in key_sets}
    )


def _save_tables(store: Store, family: TableFamily, loads: Mapping[str, int]) -> None:
    with scratch_scope(store.spark):
        materialized = family.materialize()
        store.save({name: materialized.table(name) for name in family.key_sets}, loads)

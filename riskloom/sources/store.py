"""Named Parquet outputs that become visible only through an atomic commit.

Data files are immutable, and each write attempt gets a new directory. A small manifest, published
last, maps each output to its directory::

    <store>/attempt-<id>/<name>/part-*.parquet
    <store>/_manifests/0000000001.json

A job can therefore fail at any point: no manifest references its partial writes, the previous state
stays readable, and a restart sees exactly which outputs are missing. Only one job at a time
may write to a store.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping
from threading import Lock
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from riskloom.session import map_concurrently
from riskloom.sources.folders import Folder
from riskloom.sources.scratch import compact_writer

# The partition column that :meth:`Store.write_divided` uses to route each row to an output.
OUTPUT_COL = "output"


class OutputMetadata(NamedTuple):
    """An output's path relative to the store root and, for tables, its schema as JSON."""

    folder: str
    schema: str | None = None


class Store:
    """A set of named outputs under one directory, with a record of the source batches loaded.

    With ``tidy``, an attempt written by this run is deleted once it is absent from two consecutive
    manifests, giving readers a grace period of one commit. Data from earlier runs is never deleted.
    With ``compact``, tables are written using :func:`compact_writer`.
    """

    def __init__(
        self, spark: SparkSession, path: str, tidy: bool = False, compact: bool = False
    ):
        self.spark = spark
        self.tidy = tidy
        self.compact = compact
        self.path = path.rstrip("/")
        self._manifests = self._folder("_manifests")
        self._committing = Lock()
        published = [
            name for name in self._manifests.children() if name.endswith(".json")
        ]
        state = (
            json.loads(self._manifests.read_text(published[-1])) if published else {}
        )
        self.version: int = state.get("version", 0)
        self._loads: dict[str, int] = state.get("loads", {})
        self._outputs = {
            name: OutputMetadata(*entry)
            for name, entry in state.get("outputs", {}).items()
        }
        self._superseded: list[str] = state.get("superseded", [])

    def __contains__(self, name: str) -> bool:
        return name in self._outputs

    @property
    def names(self) -> list[str]:
        """The names of the committed outputs."""
        return sorted(self._outputs)

    @property
    def loads(self) -> dict[str, int]:
        """The last committed batch ID for each loaded source."""
        return dict(self._loads)

    def has_loaded(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this batch of ``source`` is committed. A log counts as a single batch."""
        return self._loads.get(source, -1) >= batch_id

    def location(self, name: str) -> str:
        """Return the Parquet directory of a committed output, which external tools can read."""
        return f"{self.path}/{self._outputs[name].folder}"

    def read(self, *names: str, empty: StructType | str | None = None) -> DataFrame:
        """Read the named outputs, or all outputs by default. They must share one schema.

        If the store has no outputs, return an empty DataFrame with the schema ``empty``, or raise
        ``LookupError`` if none is given.
        """
        names = names or self.names
        if not names and empty is None:
            raise LookupError(f"{self.path} has no complete output")
        schema = (
            StructType.fromJson(json.loads(self._outputs[names[0]].schema))
            if names
            else empty
        )
        return self.spark.read.schema(schema).parquet(*map(self.location, names))

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, OutputMetadata]:
        """Write tables concurrently. They are not visible until committed."""
        attempt_dir = self._new_attempt()

        def write_table(name: str) -> OutputMetadata:
            self._writer(tables[name]).parquet(f"{self.path}/{attempt_dir}/{name}")
            return OutputMetadata(f"{attempt_dir}/{name}", tables[name].schema.json())

        return map_concurrently(self.spark, write_table, tables)

    def write_divided(
        self, df: DataFrame, expected: Iterable[str] = ()
    ) -> dict[str, OutputMetadata]:
        """Write one output per value of ``OUTPUT_COL`` in a single partitioned write.

        An ``expected`` name with no rows becomes an empty output. The outputs are not visible until
        committed.
        """
        attempt_dir = f"{self._new_attempt()}/outputs"
        self._writer(df).partitionBy(OUTPUT_COL).parquet(f"{self.path}/{attempt_dir}")
        prefix = f"{OUTPUT_COL}="
        folders = {
            unquote(child.removeprefix(prefix)): f"{attempt_dir}/{child}"
            for child in self._folder(attempt_dir).children()
            if child.startswith(prefix)
        }
        for name in set(expected) - set(folders):
            folders[name] = f"{attempt_dir}/{prefix}{name}"
            self._folder(folders[name]).create()
        schema = StructType(
            [field for field in df.schema if field.name != OUTPUT_COL]
        ).json()
        return {
            name: OutputMetadata(folder, schema) for name, folder in folders.items()
        }

    def write_with(
        self, name: str, save: Callable[[str], None]
    ) -> dict[str, OutputMetadata]:
        """Write a non-table artifact, such as a model, by calling ``save`` with a new path."""
        folder = f"{self._new_attempt()}/{name}"
        save(f"{self.path}/{folder}")
        return {name: OutputMetadata(folder)}

    def commit(
        self,
        outputs: Mapping[str, OutputMetadata],
        loads: Mapping[str, int] | None = None,
        retire: Iterable[str] = (),
    ) -> None:
        """Atomically add or replace ``outputs``, record ``loads`` and drop the names in ``retire``.

        ``loads`` maps each source to the last batch ID that the outputs now include.
        """
        for output in outputs.values():
            pad_part_numbers(self._folder(output.folder))
        retired = set(retire)
        with self._committing:
            retained = {
                name: output
                for name, output in self._outputs.items()
                if name not in retired
            }
            current_outputs = {**retained, **outputs}
            expired_dirs = self._superseded
            state = {
                "version": self.version + 1,
                "loads": {**self._loads, **(loads or {})},
                "outputs": current_outputs,
                "superseded": sorted(
                    _attempt_folders(self._outputs) - _attempt_folders(current_outputs)
                ),
            }
            manifest_name = f"{state['version']:010d}.json"
            self._manifests.publish_text(manifest_name, json.dumps(state, indent=1))
            self.version, self._loads, self._outputs, self._superseded = state.values()
        for attempt_dir in expired_dirs if self.tidy else ():
            self._folder("").release(attempt_dir)

    def save(
        self, tables: Mapping[str, DataFrame], loads: Mapping[str, int] | None = None
    ) -> None:
        """Write tables and commit them atomically."""
        self.commit(self.write(tables), loads)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return compact_writer(df) if self.compact else df.write

    def _new_attempt(self) -> str:
        return self._folder("").new_subfolder("attempt")

    def _folder(self, relative_path: str) -> Folder:
        return Folder(self.spark.sparkContext, f"{self.path}/{relative_path}")


def pad_part_numbers(folder: Folder) -> None:
    """Zero-pad part numbers so file names sort in task order; Spark only pads to five digits."""
    if not folder.has_child_like(f"part-{'[0-9]' * 6}*"):
        return
    for name in folder.children():
        padded = re.sub(r"^part-(\d+)", lambda match: f"part-{match[1]:0>10}", name)
        if padded != name:
            folder.move_child(name, folder, padded)


def _attempt_folders(outputs: Mapping[str, OutputMetadata]) -> set[str]:
    return {output.folder.partition("/")[0] for output in outputs.values()}

"""Tables with one row per key that take changes without being rewritten.

A table is its latest whole version plus the change files written after it.
``merge`` stores only the changed rows; readers merge them in, so a small batch
costs as much as the batch, however large the table is.  ``compact`` writes the
merged rows as the next whole version.  Versions and changes share one row of
numbers, and a version stands for everything numbered below it: its marker
file, written last, switches readers from the old files to the new one at once.
A compaction that is stopped leaves no marker and changes nothing.

The catalog entry of such a table is a view over its current files.

Stores may take part in an update over many tables (see ``Update``): what an
update writes is hidden until one commit file shows all of it together.
"""

from __future__ import annotations

import json
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almacen.operators.latest import latest_by_key, merge_latest
from almacen.operators.quality import Rule
from almacen.sources import files
from almacen.sources.tables import TableStore, number_of

#: Change files that a reader merges before the table should be compacted.
MOST_CHANGES = 20
#: Changes that weigh this share of the whole version cost readers more than a new version does.
LARGE_SHARE = 0.2


class KeyedStore(TableStore):
    """A :class:`TableStore` whose tables may also be merged by key."""

    def __init__(self, spark: SparkSession, root: str, schema: str, updates: str | None = None):
        super().__init__(spark, root, schema)
        self.updates = updates or f"{self.root}/_updates"
        self.update: str | None = None
        self.staged: set[str] = set()

    def _shown(self, meta: dict) -> bool:
        update = meta.get("update")
        return update in (None, self.update) or files.exists(self.spark, f"{self.updates}/{update}.json")

    def _marked(self, meta: dict) -> dict:
        return meta | ({"update": self.update} if self.update else {})

    def changes(self, name: str) -> list[str]:
        """Folders of the changes since the latest whole version, oldest first."""
        current = self.current_path(name)
        return [path for path in self._written(name, "d") if number_of(path) > number_of(current)]

    def merge(self, changes: DataFrame, name: str, key: str, sequence: str | None, comment: str = "",
              properties: dict[str, str] | None = None, rules: Sequence[Rule] = ()) -> None:
        """Merge ``changes``, one row per ``key``, into table ``name``.

        Of several rows of a key the one with the greatest ``sequence`` stays;
        without a sequence, the one merged last.
        """
        meta = {"key": key, "sequence": sequence}
        if not self.exists(name):
            self.publish(changes, name, comment, properties, rules, meta=meta)
            return
        self._write(changes, name, "d", rules, None, {})
        self._show(name)

    def read(self, name: str) -> DataFrame:
        path, schema, meta = self._latest(name)
        changes = self.changes(name)
        current = self.spark.read.schema(schema).parquet(path)
        if not changes:
            return current
        key, sequence = meta["key"], meta["sequence"]
        if sequence:
            return merge_latest(current, self.spark.read.schema(schema).parquet(*changes), key, sequence)
        numbered = [self.spark.read.schema(schema).parquet(p).withColumn("_number", F.lit(number_of(p))) for p in changes]
        fresh = numbered[0]
        for more in numbered[1:]:
            fresh = fresh.unionByName(more)
        fresh = latest_by_key(fresh, key, "_number").drop("_number")
        return current.join(fresh.select(key), key, "left_anti").select(*schema.names).unionByName(fresh)

    def compact(self, name: str) -> None:
        """Store the table as one whole version in few files; its rows stay the same."""
        _, _, meta = self._latest(name)
        if self.changes(name):
            self.publish(self.read(name).hint("rebalance"), name, meta["comment"], meta["properties"],
                         meta={"key": meta["key"], "sequence": meta["sequence"]})

    def compact_if_scattered(self, name: str) -> None:
        """Compact a table whose changes are many or large, as readers merge them anew each time."""
        changes = self.changes(name)
        if len(changes) >= MOST_CHANGES or changes and (
                sum(files.size(self.spark, path) for path in changes)
                >= LARGE_SHARE * files.size(self.spark, self.current_path(name))):
            self.compact(name)

    def _point(self, name: str, path: str, comment: str, properties: dict[str, str],
               schema: T.StructType | None = None) -> None:
        if self.update:
            self.staged.add(name)
            return
        meta = self._latest(name)[2]
        if not meta.get("key"):
            super()._point(name, path, comment, properties, schema)
            return
        columns, changes = [f"`{c}`" for c in schema.names], self.changes(name)
        # One pattern for all current folders, so that the view reads them as one table.
        folders = ",".join(p.rpartition("/")[2] for p in [path, *changes])
        rows = f"parquet.`{self.folder(name)}/{{{folders}}}`" if changes else f"parquet.`{path}`"
        if changes:
            key, number = f"`{meta['key']}`", r"int(regexp_extract(_metadata.file_path, '/[vd]=([0-9]+)-[^/]*/[^/]*$', 1))"
            first = f"`{meta['sequence']}`" if meta["sequence"] else number
            rest = ", ".join([first, *[c for c in columns if c not in (key, first)]])
            wanted = ", ".join(c if c == key else f"latest.{c}" for c in columns)
            rows = f"(SELECT {wanted} FROM (SELECT {key}, max(struct({rest})) AS latest FROM {rows} GROUP BY {key}))"
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        text = comment.replace("'", "\\'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT '{text}'"
                       + (f" TBLPROPERTIES ({props})" if props else "")
                       + f" AS SELECT * FROM {rows}")


class Update:
    """One update over the tables of several stores: readers see all of it or nothing.

    Inside the ``with`` block the stores read and write the update's own
    tables.  Leaving it normally writes one commit file, holding ``state``; an
    error leaves every table as it was.
    """

    def __init__(self, stores: Sequence[KeyedStore], state: dict):
        self.stores, self.state = stores, state
        self.spark, self.folder = stores[0].spark, stores[0].updates

    @staticmethod
    def last_state(store: KeyedStore) -> dict:
        """The state of the last update that was committed; empty before the first."""
        done = files.list_files(store.spark, store.updates)
        return json.loads(files.read_text(store.spark, f"{store.updates}/{done[-1]}")) if done else {}

    def __enter__(self) -> "Update":
        done = files.list_files(self.spark, self.folder)
        number = int(done[-1].split("-")[0]) + 1 if done else 1
        self.name = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        for store in self.stores:
            store.update, store.staged = self.name, set()
        return self

    def __exit__(self, kind, error, trace) -> None:
        for store in self.stores:
            store.update = None
        if kind is None:
            files.write_text(self.spark, f"{self.folder}/{self.name}.json", json.dumps(self.state))
            for store in self.stores:
                for name in sorted(store.staged):
                    store.register(name)

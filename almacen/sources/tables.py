"""Published tables: whole-table replacement that readers see atomically.

Each publish writes the new contents to a fresh version folder
``<root>/<name>/v=<number>-<token>``, checks the rules over the *written*
files (so the check and the table see exactly the same rows, without
caching the input), and only then switches the catalog entry to the new
folder with ``ALTER TABLE ... SET LOCATION``, a single metadata change.
Readers see the old version or the new one, never a mix; a failed check
leaves the old version in place and removes the folder it just wrote.
A ``_published`` marker in the version folder lets a new session (or a new
application with its own catalog) find the current version again.

Limits: one writer per table.  ``keyed.Update`` commits many tables together.
"""

from __future__ import annotations

import json
import uuid
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from almacen.operators.quality import Rule, enforce
from almacen.sources import files

MARKER = "_published"
#: Version folders that this process has written; only these may be removed again.
_made: set[str] = set()


def number_of(path: str) -> int:
    """The number of a version or change folder."""
    return int(path.rpartition("/")[2].split("=")[1].split("-")[0])


class TableStore:
    """Tables of one layer (``schema``) stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")

    def qualified(self, name: str) -> str:
        return f"`{self.schema}`.`{name}`"

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folders(self, name: str) -> list[str]:
        """Folders of whole versions (``v=``) and of changes (``d=``), complete or not."""
        return [f"{self.folder(name)}/{d}" for d in files.list_dirs(self.spark, self.folder(name)) if d[:2] in ("v=", "d=")]

    def _written(self, name: str, kind: str) -> list[str]:
        """Complete folders of one kind that readers may see, oldest first."""
        found = []
        for path in self._folders(name):
            if path.rpartition("/")[2].startswith(f"{kind}="):
                text = files.read_text(self.spark, f"{path}/{MARKER}")
                if text is not None and self._shown(json.loads(text or "{}")):
                    found.append(path)
        return found

    def _shown(self, meta: dict) -> bool:
        return True

    def _marked(self, meta: dict) -> dict:
        return meta

    def versions(self, name: str) -> list[str]:
        """Folders of the stored whole versions, oldest first."""
        return self._written(name, "v")

    def current_path(self, name: str) -> str | None:
        """Folder of the latest published version, or None."""
        return (self.versions(name) or [None])[-1]

    def read_version(self, path: str) -> DataFrame:
        """The contents of one of ``versions``, as they were published."""
        meta = json.loads(files.read_text(self.spark, f"{path}/{MARKER}"))
        return self.spark.read.schema(T.StructType.fromJson(json.loads(meta["schema"]))).parquet(path)

    def drop_old(self, name: str, keep: int = 1) -> list[str]:
        """Delete versions and changes that the last ``keep`` versions do not need.

        Call it when nobody reads them any more.  Only folders that this process
        wrote are deleted; those of earlier runs are returned.
        """
        first = number_of(self.versions(name)[-keep:][0])
        old = [path for path in self._folders(name) if number_of(path) < first]
        for path in _made.intersection(old):
            files.delete_tree(self.spark, path)
        return sorted(set(old) - _made)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        """The contents of this store's latest published version.

        Read from the version's own folder, so another store that uses the
        same schema name in the catalog cannot get in between.
        """
        path, schema, _ = self._latest(name)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)

    def _latest(self, name: str) -> tuple[str, T.StructType | None, dict]:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no published version of {self.schema}.{name}")
        meta = json.loads(files.read_text(self.spark, f"{path}/{MARKER}") or "{}")
        return path, T.StructType.fromJson(json.loads(meta["schema"])) if "schema" in meta else None, meta

    def register(self, name: str) -> None:
        """Point the catalog at the latest published version (e.g. in a new session)."""
        path, schema, meta = self._latest(name)
        self._point(name, path, meta.get("comment", ""), meta.get("properties", {}), schema)

    def _point(self, name: str, path: str, comment: str, properties: dict[str, str],
               schema: T.StructType | None = None) -> None:
        table = self.qualified(name)
        exists = self.spark.catalog.tableExists(f"{self.schema}.{name}")
        if exists and schema is not None:
            known = {f.name: f.dataType for f in self.spark.table(table).schema}
            wanted = {f.name: f.dataType for f in schema}
            added = [c for c in wanted if c not in known]
            if all(wanted.get(c) == kind for c, kind in known.items()):
                if added:
                    columns = ", ".join(f"`{c}` {wanted[c].simpleString()}" for c in added)
                    self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")
            else:
                # Columns gone or of another type: only a new entry can say so (data untouched).
                self.spark.sql(f"DROP TABLE {table}")
                exists = False
        if exists:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            if properties:
                props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
                self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")
            self.spark.sql(f"REFRESH TABLE {table}")
        else:
            props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            comment_sql = comment.replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {table} USING parquet LOCATION '{path}' "
                f"COMMENT '{comment_sql}'" + (f" TBLPROPERTIES ({props})" if props else ""))

    def publish(self, df: DataFrame, name: str, comment: str = "",
                properties: dict[str, str] | None = None,
                rules: Sequence[Rule] = (),
                check: Callable[[DataFrame], None] | None = None,
                meta: dict | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` after ``rules`` (and ``check``) pass."""
        self._write(df, name, "v", rules, check,
                    {"comment": comment, "properties": dict(properties or {})} | (meta or {}))
        self._show(name)
        return self.read(name)

    def _show(self, name: str) -> None:
        path, schema, meta = self._latest(name)
        self._point(name, path, meta["comment"], meta["properties"], schema)

    def _write(self, df: DataFrame, name: str, kind: str, rules: Sequence[Rule],
               check: Callable[[DataFrame], None] | None, meta: dict) -> None:
        """Write ``df`` to a new folder and mark it complete if it passes the checks."""
        number = max(map(number_of, self._folders(name)), default=0) + 1
        path = f"{self.folder(name)}/{kind}={number:08d}-{uuid.uuid4().hex[:8]}"
        _made.add(path)
        df.write.mode("errorifexists").parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        try:
            if rules:
                enforce(written, rules, f"{self.schema}.{name}")
            if check is not None:
                check(written)
        except Exception:
            files.delete_tree(self.spark, path)
            raise
        files.write_text(self.spark, f"{path}/{MARKER}", json.dumps(self._marked(meta | {"schema": df.schema.json()})))

    def append_folder(self, df: DataFrame, name: str, part: str) -> None:
        """Write ``df`` as partition ``part`` of an append-only table (idempotent
        per part: a replayed part overwrites its own folder)."""
        df.write.mode("overwrite").parquet(f"{self.folder(name)}/{part}")

    def append_once(self, df: DataFrame, name: str, part: str) -> None:
        """Write ``df`` as partition ``part`` of an append-only table, unless the part is complete already."""
        path = f"{self.folder(name)}/{part}"
        if not files.exists(self.spark, f"{path}/{MARKER}"):
            df.write.mode("overwrite").parquet(path)
            files.write_text(self.spark, f"{path}/{MARKER}", "{}")

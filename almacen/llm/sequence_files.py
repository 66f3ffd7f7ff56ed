"""Token ids in Arrow files of equal-length sequences, read without copying.

Each file holds record batches of fixed-size lists: ``ids`` (``length`` token
ids) and ``mask`` (true where an id is one, false in the padding that fills a
file's last sequence).  All batches but the last have the same rows, so any
sequence is found by arithmetic and mapped from disk as it stands.  A second
file beside it says where each document starts.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.llm.order import partitions
from almacen.llm.store import kept
from almacen.llm.word_ids import WordEncoder

LENGTH = 2048
BATCH = 128
#: A file is closed at the end of the document that takes it past this many ids.
FILE_IDS = 1 << 25

INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "file string, first_doc_id long, n_docs long, n_tokens long"


def _place(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path if "://" in path else f"file://{path.removeprefix('file:')}")


class _Writer:
    """One sequence file under a name of its own; it counts once it is in the manifest."""

    def __init__(self, folder: str, kind: np.dtype, length: int):
        files, root = _place(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.arrow"
        self.path, self.length, self.kind = posixpath.join(folder, name), length, pa.from_numpy_dtype(kind)
        self.schema = pa.schema([("ids", pa.list_(self.kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.out = files.open_output_stream(posixpath.join(root, name))
        self.docs = files.open_output_stream(posixpath.join(root, name + ".docs"))
        self.sequences = pa.ipc.new_file(self.out, self.schema)
        self.index = pa.ipc.new_file(self.docs, INDEX)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = self.n_docs = 0
        self.first: int | None = None

    def add(self, doc_ids: list[int | None], tokens: list[np.ndarray]) -> None:
        sizes = np.array([len(t) for t in tokens], np.int64)
        starts = self.n_tokens + np.cumsum(sizes) - sizes
        self.index.write_batch(pa.record_batch([pa.array(doc_ids, pa.int64()), starts, sizes], schema=INDEX))
        if not self.n_docs:
            self.first = doc_ids[0]
        self.n_docs += len(doc_ids)
        self.n_tokens += int(sizes.sum())
        self.waiting += tokens
        self.n_waiting += int(sizes.sum())
        self._write(BATCH * self.length)

    def _write(self, step: int) -> None:
        if self.n_waiting < step:
            return
        ids = np.concatenate(self.waiting)
        whole = len(ids) - len(ids) % step
        for i in range(0, whole, step):
            self._batch(ids[i:i + step], step)
        self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.sequences.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def close(self) -> dict:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            self._batch(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        for x in (self.sequences, self.index, self.out, self.docs):
            x.close()
        return {"file": self.path, "first_doc_id": self.first, "n_docs": self.n_docs, "n_tokens": self.n_tokens}


class SequenceFile:
    """Random access to one file's sequences, masks and documents."""

    def __init__(self, path: str):
        files, name = _place(path)
        source = pa.memory_map(name) if isinstance(files, pa.fs.LocalFileSystem) else files.open_input_file(name)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.rows = self.file.get_batch(0).num_rows if self.file.num_record_batches else 1
        self.docs = pa.ipc.open_file(files.open_input_file(name + ".docs"))

    def _values(self, column: int, batch: int) -> pa.Array:
        return self.file.get_batch(batch).column(column).flatten()

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``; the ids are a view of the file."""
        batch, row = divmod(i, self.rows)
        part = slice(row * self.length, (row + 1) * self.length)
        return (self._values(0, batch)[part].to_numpy(),
                self._values(1, batch)[part].to_numpy(zero_copy_only=False))

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start``, from as many batches as hold them."""
        step, found = self.rows * self.length, []
        while count > 0:
            batch, at = divmod(start, step)
            found.append(self._values(0, batch)[at:at + count].to_numpy())
            start, count = start + len(found[-1]), count - len(found[-1])
        return found[0] if len(found) == 1 else np.concatenate([np.empty(0, np.uint16), *found])


def write_sequences(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 2,
                    length: int = LENGTH, file_ids: int = FILE_IDS) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order.

    ``end_id`` follows every document, so a null or empty text has that id
    alone.  Returns the manifest, a row for each file: its path, first doc_id,
    documents and ids.  Files that a failed or repeated task left are in no
    manifest and are never read.  An empty table gives an empty manifest.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = WordEncoder.of(vocabulary), None
        end = np.array([end_id], encoder.kind)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                tokens = [np.concatenate([ids, end]) for ids in encoder.encode(part.column(1).to_pylist())]
                out = out or _Writer(folder, encoder.kind, length)
                out.add(part.column(0).to_pylist(), tokens)
                if out.n_tokens >= file_ids:
                    yield pa.RecordBatch.from_pylist([out.close()])
                    out = None
        if out:
            yield pa.RecordBatch.from_pylist([out.close()])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id"))
    return kept(ordered.mapInArrow(write, MANIFEST))


def read_documents(manifest: DataFrame) -> DataFrame:
    """Each document's place and checksum, read back from the files of ``manifest``.

    ``start`` counts the ids of all documents before it in all files; the
    manifest's running total has one row for each file.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = SequenceFile(row["file"])
                for i in range(file.docs.num_record_batches):
                    docs = file.docs.get_batch(i)
                    starts, sizes = docs.column("start").to_numpy(), docs.column("n_tokens").to_numpy()
                    sums = [zlib.crc32(file.tokens(s, n).astype("<u4")) for s, n in zip(starts, sizes)]
                    yield pa.RecordBatch.from_arrays(
                        [docs.column("doc_id"), pa.array(starts + row["before"]), docs.column("n_tokens"),
                         pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # Files share a first doc_id only where doc_id repeats; their paths then settle the order.
    earlier = Window.orderBy("first_doc_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return (placed.repartition(4 * partitions(manifest), "file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))

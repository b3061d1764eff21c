"""Token ids of a corpus in compact binary files, in a chosen order, and back.

A file holds blocks of Simple-8b words (see :mod:`loanbook.llm.simple8b`), then a footer: the
byte offset and sizes of every block and the id and length of every document. All numbers are
little-endian. Layout: blocks, block index, documents (Arrow IPC), byte lengths of both, magic.
"""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, Window, functions as F

from loanbook.llm import simple8b
from loanbook.llm.storage import stored
from loanbook.llm.text_arrays import slices
from loanbook.llm.tokenizing import encoder

MAGIC = b"S8BTOKEN"
BLOCK_INDEX = np.dtype([("offset", "<i8"), ("words", "<i4"), ("escaped", "<i4"), ("ids", "<i4")])
FILE_SCHEMA = "part long, number long, path string, documents long, ids long"


def write_tokens(docs: DataFrame, doc_id: str, text: str, tokenizer: str, end_id: int, folder: str,
                 file_ids: int = 1 << 25, order: Column = None) -> DataFrame:
    """Tokenize every text, append ``end_id``, and write the ids in ascending order of
    ``order``, by default the ``doc_id``.

    Returns the files in that order: ``path``, ``documents``, ``ids`` and ``start``, the number of
    ids in all files before. A null text is empty and a null key comes first; rows with equal keys
    lie side by side. A file is closed after ``file_ids`` ids. Files are named per task attempt
    and listed when the task commits, so a lost executor leaves no trace in the result.
    """
    def write(batches):
        filesystem, base = pa.fs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        encode, writer, number = encoder(tokenizer).encode, None, 0
        for batch in slices(batches, max_bytes=2 << 20):
            ids, counts = encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            if writer is None:
                name = f"{uuid.uuid4().hex}.s8b"
                writer = _Writer(filesystem.open_output_stream(f"{base}/{name}", compression=None))
            writer.add(batch.column(0), counts + 1, ids)
            if writer.ids >= file_ids:
                yield writer.close(batch.column(2)[0].as_py(), number, f"{folder}/{name}")
                writer, number = None, number + 1
        if writer is not None:
            yield writer.close(batch.column(2)[0].as_py(), number, f"{folder}/{name}")

    key = F.col(doc_id).cast("long")
    ordered = (docs.select(key.alias("doc_id"), F.col(text).alias("text"), (key if order is None else order).alias("order"))
               .repartitionByRange("order").sortWithinPartitions("order")
               .select("doc_id", "text", F.spark_partition_id().cast("long").alias("part")))
    files = stored(ordered.mapInArrow(write, FILE_SCHEMA), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


class _Writer:
    def __init__(self, out):
        self.out, self.size, self.ids, self.held = out, 0, 0, np.empty(0, np.uint32)
        self.index, self.doc_ids, self.counts = [], [], []

    def add(self, doc_ids, counts, ids):
        self.doc_ids.append(doc_ids)
        self.counts.append(counts)
        self.ids += len(ids)
        self.held = np.append(self.held, ids)
        full = len(self.held) // simple8b.BLOCK * simple8b.BLOCK
        for at in range(0, full, simple8b.BLOCK):
            self._block(self.held[at:at + simple8b.BLOCK])
        self.held = self.held[full:]

    def _block(self, ids):
        words, places, escaped = simple8b.encode(ids)
        data = words.astype("<u8").tobytes() + places.astype("<u4").tobytes() + escaped.astype("<u8").tobytes()
        self.index.append((self.size, len(words), len(places), len(ids)))
        self.out.write(data)
        self.size += len(data)

    def close(self, part, number, path):
        if len(self.held):
            self._block(self.held)
        counts = np.concatenate(self.counts)
        documents = pa.RecordBatch.from_arrays([pa.concat_arrays(self.doc_ids), pa.array(counts)], ["doc_id", "ids"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_batch(documents)
        index, table = np.array(self.index, BLOCK_INDEX).tobytes(), sink.getvalue().to_pybytes()
        self.out.write(index + table + np.array([len(index), len(table)], "<i8").tobytes() + MAGIC)
        self.out.close()
        return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [path],
                                           "documents": [len(counts)], "ids": [self.ids]})


def read_tokens(files: DataFrame) -> DataFrame:
    """Documents of token files (``path``, ``start``): ``doc_id``, ``start`` (ids of all documents
    before it) and ``tokens``, its ids as little-endian unsigned 32-bit integers."""
    def read(batches):
        for batch in batches:
            for file in batch.to_pylist():
                yield from _documents(file["path"], file["start"])

    tasks = max(1, files.count())
    return (files.select("path", "start").repartition(tasks)
            .mapInArrow(read, "doc_id long, start long, tokens binary"))


def _documents(path, start):
    filesystem, name = pa.fs.FileSystem.from_uri(path)
    with filesystem.open_input_file(name) as source:
        end = source.size() - 16 - len(MAGIC)
        source.seek(end)
        sizes = np.frombuffer(source.read(16), "<i8")
        if source.read() != MAGIC:
            raise ValueError(f"{path} is not a token file")
        source.seek(end - int(sizes.sum()))
        index = np.frombuffer(source.read(int(sizes[0])), BLOCK_INDEX)
        documents = pa.ipc.open_stream(source.read(int(sizes[1]))).read_all().combine_chunks()
        doc_ids, ends = documents.column(0), np.cumsum(documents.column(1).to_numpy())
        done, first, held = 0, 0, np.empty(0, "<u4")  # documents given out; ids before and in `held`
        for number, block in enumerate(index):
            source.seek(int(block["offset"]))
            words = np.frombuffer(source.read(8 * int(block["words"])), "<u8")
            places = np.frombuffer(source.read(4 * int(block["escaped"])), "<u4")
            escaped = np.frombuffer(source.read(8 * int(block["escaped"])), "<u8")
            held = np.append(held, simple8b.decode(words, places, escaped, int(block["ids"])).astype("<u4"))
            whole = int(np.searchsorted(ends, first + len(held), "right"))
            if whole > done and (len(held) >= 1 << 20 or number == len(index) - 1):
                cuts = np.append(first, ends[done:whole])
                tokens = pa.Array.from_buffers(pa.large_binary(), whole - done, [
                    None, pa.py_buffer((4 * (cuts - first)).astype(np.int64)), pa.py_buffer(held.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays(doc_ids.slice(done, whole - done).chunks), pa.array(start + cuts[:-1]),
                     tokens.cast(pa.binary())], ["doc_id", "start", "tokens"])
                held, first, done = held[cuts[-1] - first:], int(cuts[-1]), whole

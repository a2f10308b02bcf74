"""Token ids as Arrow files of equal-length sequences, which readers can map into memory.

Each file is in Arrow's IPC file format. Row i of it is a sequence: ``input_ids`` and ``mask`` are
fixed-size lists, so a row's values lie at a known place and are read without copying. Ids take two
bytes each, or four if the vocabulary needs them. The mask is true for tokens and false for padding
after a file's last one. ``ended`` lists the documents whose end token stands in the row, and
``ends_at`` where.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstats.llm.text import slices
from vitalstats.session import checkpoint_root

SEQUENCE, BATCH_ROWS = 2048, 256
END_ID = 0
#: Pieces of text whose ids a Python worker remembers, in characters.
REMEMBERED = 16_000_000
_AFTER_SPACE = re.compile(r" (?!\S)")


class _Known(dict):
    """Ids by piece; those of pieces that came after it was full are kept for one call only."""

    def __init__(self):
        self.passing: dict[str, bytes] = {}
        self.characters = 0

    def __missing__(self, piece: str) -> bytes:
        return self.passing[piece]


@functools.cache  # workers serve many tasks, and go on with what they know
class Encoder:
    """Ids of whole texts under a byte-level BPE tokenizer.

    Such a tokenizer always cuts a text before a space that a non-space follows, so the piece from
    one such space to the next has the same ids in any text. Ids of pieces seen before are taken
    from memory. Of new pieces, plain words, which the tokenizer never cuts further before merging, go
    straight to its merging model; the others are encoded together. Texts with other spacing are
    encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.uint16 if max(vocabulary.values()) < 1 << 16 else np.uint32
        self.leads = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            self.leads[i] = token.startswith("Ġ")
        self.known = _Known()
        self.merge = self.tokenizer.model.tokenize
        self.code = np.dtype(self.dtype).char
        # The vocabulary writes each byte as a character: itself if printable, else one from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        self.letters = {b: 256 + k for k, b in enumerate(others)}
        self.marks = {x: array(self.code, [vocabulary[x]]).tobytes() for x in ",.;:!?" if x in vocabulary}

    def _word(self, piece: str) -> bytes | None:
        """Ids of a space and a word of letters, with or without a punctuation mark; else None."""
        mark = b""
        if not piece.isalpha():
            mark, piece = self.marks.get(piece[-1]), piece[:-1]
            if mark is None or not piece.isalpha():
                return None
            if piece in self.known:
                return self.known[piece] + mark
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [t.id for t in self.merge("Ġ" + piece)]).tobytes() + mark

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def __call__(self, texts: list[str]) -> list[bytes]:
        known = self.known
        pieces = [None if _AFTER_SPACE.search(x) else x.split(" ") for x in texts]
        new = [p for p in set().union(*(x[1:] for x in pieces if x)) if p not in known]
        found = dict(zip(new, map(self._word, new)))
        rest = [p for p, ids in found.items() if ids is None]
        if rest:
            data = self._plain([" " + " ".join(rest)])[0]
            width = np.dtype(self.dtype).itemsize
            cuts = (np.flatnonzero(self.leads[np.frombuffer(data, self.dtype)]) * width).tolist()
            found.update(zip(rest, map(data.__getitem__, map(slice, cuts, [*cuts[1:], len(data)]))))
        size = sum(map(len, found))
        if known.characters + size <= REMEMBERED:
            known.update(found)
            known.characters += size
        else:
            known.passing = found
        whole = iter(self._plain([x if p is None else p[0] for x, p in zip(texts, pieces)]))
        ids_of = known.__getitem__
        return [next(whole) + (b"".join(map(ids_of, x[1:])) if x else b"") for x in pieces]


def _schema(dtype: type, sequence: int) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(dtype), sequence)), ("mask", pa.list_(pa.bool_(), sequence)),
                      ("ended", pa.list_(pa.int64())), ("ends_at", pa.list_(pa.int32()))])


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def _qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system, as Spark resolves it: without a scheme it is in the cluster's default one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    name = path.makeQualified(system.getUri(), system.getWorkingDirectory()).toString()
    return f"file://{name[5:]}" if name.startswith("file:/") and not name.startswith("file://") else name


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Encode every text and write the ids, in ascending doc_id order, to new files in ``folder``.

    Returns a written table with a row per file: ``path``, ``first_doc``, ``documents``, ``tokens``
    and ``start`` (tokens of all files before it). Only files in this table count: a task that runs
    twice leaves a second file that it does not name. ``tokenizer`` is the path of a tokenizer file
    that every executor can read, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    A null text is an empty one: just the end token. Rows without a doc_id come first; rows with equal
    doc_id stand together in any order. No rows give no files. Other columns are not read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    run = f"{_qualified(docs.sparkSession, folder).rstrip('/')}/tokens-{uuid.uuid4().hex}"

    def write(batches):
        from pyspark import TaskContext

        encode = Encoder(path)
        schema, end, sink = _schema(encode.dtype, sequence), np.full(1, END_ID, encode.dtype), None
        ids, docs_ended, end_places = [], [], []
        held = tokens = documents = 0
        first = None

        def put(last: bool):
            """Write the full sequences held, or at the end all."""
            nonlocal ids, held, docs_ended, end_places
            values = np.concatenate(ids)
            rows = -(-held // sequence) if last else held // sequence
            size = min(rows * sequence, held)
            places = np.array(end_places, np.int64)
            done = int(np.searchsorted(places, size))
            offsets = pa.array(np.searchsorted(places[:done], np.arange(rows + 1) * sequence), pa.int32())
            sink.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(np.append(values[:size], np.zeros(rows * sequence - size, values.dtype))), sequence),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * sequence) < size), sequence),
                pa.ListArray.from_arrays(offsets, pa.array(docs_ended[:done], pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array(places[:done] % sequence, pa.int32()))], schema=schema))
            ids, held = [values[size:]], held - size
            docs_ended, end_places = docs_ended[done:], (places[done:] - size).tolist()

        for batch in slices(batches):
            if sink is None:
                system, root = _file_system(run)
                system.create_dir(root, recursive=True)
                name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.arrow"
                stream = system.open_output_stream(f"{root}/{name}")
                sink = pa.ipc.new_file(stream, schema)
                first = batch["doc_id"][0].as_py()
            for doc, data in zip(batch["doc_id"].to_pylist(), encode([x or "" for x in batch["text"].to_pylist()])):
                own = np.frombuffer(data, encode.dtype)
                ids += [own, end]
                held += len(own) + 1
                tokens += len(own) + 1
                documents += 1
                docs_ended.append(doc)
                end_places.append(held - 1)
                if held >= sequence * BATCH_ROWS:
                    put(False)
        if sink is not None:
            if held:
                put(True)
            sink.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [f"{run}/{name}"], "first_doc": pa.array([first], pa.int64()), "documents": [documents], "tokens": [tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "part bigint, path string, first_doc bigint, documents bigint, tokens bigint").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    # A row per file: the list of starts is small, and the files keep their one partition each.
    return files.join(F.broadcast(starts), "part").drop("part")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read back the files that ``write_token_files`` lists, a row per document.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` (with the end
    token) and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, at = _file_system(path)
                local = isinstance(system, pyarrow.fs.LocalFileSystem)
                with (pa.memory_map(at) if local else system.open_input_file(at)) as source:
                    table, crc, open_tokens = pa.ipc.open_file(source), 0, 0
                    for k in range(table.num_record_batches):
                        rows = table.get_batch(k)
                        ids = rows["input_ids"].flatten().to_numpy().astype("<u4", copy=False)
                        row = np.repeat(np.arange(len(rows)), rows["ended"].value_lengths().to_numpy())
                        ends = row * rows["input_ids"].type.list_size + rows["ends_at"].flatten().to_numpy() + 1
                        sums, sizes, low = [], [], 0
                        for high in ends.tolist():
                            sums.append(zlib.crc32(ids[low:high], crc))
                            sizes.append(high - low + open_tokens)
                            low, crc, open_tokens = high, 0, 0
                        if k < table.num_record_batches - 1:
                            crc, open_tokens = zlib.crc32(ids[low:], crc), open_tokens + len(ids) - low
                        sizes = np.array(sizes, np.int64)
                        starts = start + np.cumsum(sizes) - sizes
                        start += int(sizes.sum())
                        if len(sizes):
                            yield pa.RecordBatch.from_arrays([rows["ended"].flatten(), pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())],
                                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "start").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_table(docs: DataFrame, folder: str | None = None, **options) -> DataFrame:
    """Write the token files of ``docs`` and read them back; by default in the checkpoint folder."""
    return read_token_files(write_token_files(docs, folder or checkpoint_root(docs.sparkSession), **options))

"""Token ids as Arrow files of equal-length sequences.

The ids of all documents, in the order of their doc_id, are cut into sequences of
equal length. A file is an Arrow IPC file (the random access format) whose
record batches hold fixed-size lists, so a reader that maps the file into memory
gets any sequence and its mask as views, without parsing or copying:

* ``ids``: the sequence, with the smallest unsigned type that holds the vocabulary;
* ``mask``: which places hold ids; only a file's last sequence has others;
* ``documents``: doc_id and place of every document that begins in the sequence."""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelytics.llm.terms import NO_SPACE, WORDS_AND_SIGNS, text_terms

#: Sequences of a record batch.
BATCH_SEQUENCES = 512
#: Words remembered, twice so many at most, and bytes encoded at a time.
_WORDS_KNOWN = 150_000
_BLOCK = 1 << 20
#: Words of letters that stay letters, each one, in lower case and composed form.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_FILES = "part int, file string, documents long, tokens long"


def default_tokenizer() -> str:
    """The tokenizer file for lower-case words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Ids of texts by a tokenizer that never joins characters across white space
    or between letters and signs such as commas.

    Each different word is encoded once and remembered while it is in use; texts
    repeat most of their words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self._ids("a b, 1.") != [i for word in ("a", "b", ",", "1", ".") for i in self._ids(word)]:
            raise ValueError(f"{path} does not split texts between words and signs")
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _pieces(self, words: list[str]) -> list[bytes]:
        """The ids of each word as bytes."""
        new = []
        for word in words:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new.append(word)
        for i in range(0, len(new), 2_000):
            self._encode(new[i:i + 2_000])
        pieces = [self.known[w] for w in words]
        if len(self.known) > _WORDS_KNOWN:
            self.known, self.older = {}, self.known
        return pieces

    def _encode(self, words: list[str]) -> None:
        plain = [w for w in words if _PLAIN.fullmatch(w)]
        ids = np.array(self._ids(" ".join(plain)), self.dtype)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):  # ids tell where words end, so one call does for all
            size, ids = self.dtype.itemsize, ids.tobytes()
            bounds = [0, *(ends * size).tolist()]
            self.known.update(zip(plain, map(ids.__getitem__, map(slice, bounds, bounds[1:])), strict=True))
            words = [w for w in words if w not in self.known]
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update(zip(words, (np.array(x.ids, self.dtype).tobytes() for x in found), strict=True))

    def rows(self, column: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of the texts, each followed by ``end_id``, in blocks, and where in
        the block texts end."""
        finished = 0
        for done, rows, words in text_terms(column, NO_SPACE, lower=False,
                                            apart=WORDS_AND_SIGNS, block=_BLOCK):
            words = words.dictionary_encode()
            pieces = [*self._pieces(words.dictionary.to_pylist()), np.array([end_id], self.dtype).tobytes()]
            codes = np.insert(words.indices.to_numpy(), np.searchsorted(rows, np.arange(finished, done), "right"),
                              len(pieces) - 1)
            finished = done
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.dtype.itemsize
            flat = np.frombuffer(b"".join(pieces), self.dtype)
            lengths = sizes[codes]
            ends = np.cumsum(lengths)
            first = (np.cumsum(sizes) - sizes)[codes] - (ends - lengths)
            yield flat[np.repeat(first, lengths) + np.arange(lengths.sum())], ends[codes == len(pieces) - 1]


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, kept for the tasks that follow in this process."""
    return WordEncoder(path)


class SequenceWriter:
    """Writes documents one after the other into a file of equal-length sequences."""

    def __init__(self, sink, size: int, dtype: np.dtype):
        kind = pa.from_numpy_dtype(dtype)
        begun = pa.struct([("doc_id", pa.int64()), ("place", pa.int32())])
        self.schema = pa.schema([("ids", pa.list_(kind, size)), ("mask", pa.list_(pa.bool_(), size)),
                                 ("documents", pa.list_(begun))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.size, self.dtype, self.kind = size, dtype, kind
        self.waiting: list[np.ndarray] = []
        self.begun: list[tuple[int | None, int]] = []
        self.written = self.tokens = self.documents = 0

    def begin(self, doc_id: int | None, position: int) -> None:
        """A document begins ``position`` ids behind those added so far."""
        self.begun.append((doc_id, self.tokens + position))
        self.documents += 1

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.tokens += len(ids)
        full = BATCH_SEQUENCES * self.size
        if self.tokens - self.written >= full:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // full * full
            for i in range(0, whole, full):
                self._write(ids[i:i + full])
            self.waiting = [ids[whole:]]

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.size)
        padded = np.zeros(rows * self.size, self.dtype)
        padded[:len(ids)] = ids
        n = next((k for k, (_, p) in enumerate(self.begun) if p >= self.written + len(ids)), len(self.begun))
        begun, self.begun = self.begun[:n], self.begun[n:]
        places = np.array([p for _, p in begun], np.int64) - self.written
        counts = np.searchsorted(places, np.arange(rows + 1) * self.size).astype(np.int32)
        documents = pa.StructArray.from_arrays(
            [pa.array([d for d, _ in begun], pa.int64()), pa.array((places % self.size).astype(np.int32))],
            fields=list(self.schema.field("documents").type.value_type))
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(padded, self.kind), self.size),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), self.size),
            pa.ListArray.from_arrays(pa.array(counts), documents)], schema=self.schema))
        self.written += len(ids)

    def close(self) -> None:
        if self.tokens > self.written:
            self._write(np.concatenate(self.waiting))
        self.file.close()


class SequenceFile:
    """Random access to the sequences of one file.

    ``file[i]`` gives the ids of sequence i as a numpy array and its mask as an
    Arrow array. Both are views of the mapped file; nothing is copied."""

    def __init__(self, source: str | pa.NativeFile):
        self.file = pa.ipc.open_file(pa.memory_map(source) if isinstance(source, str) else source)
        batches = self.file.num_record_batches
        last = self.file.get_batch(batches - 1).num_rows if batches else 0
        self.length = max(0, batches - 1) * BATCH_SEQUENCES + last

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        if not 0 <= i < self.length:
            raise IndexError(i)
        batch = self.file.get_batch(i // BATCH_SEQUENCES)
        ids, mask = (batch.column(c)[i % BATCH_SEQUENCES].values for c in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask

    def documents(self) -> Iterator[tuple[int | None, int, int, int]]:
        """doc_id, start in the file, number of ids and CRC-32 of every document.

        The checksum is taken over the ids as little-endian 32-bit numbers."""
        doc_id, start, crc, position = None, None, 0, 0
        for k in range(self.file.num_record_batches):
            batch = self.file.get_batch(k)
            ids = batch.column("ids").flatten().to_numpy()[:batch.column("mask").flatten().true_count]
            ids = ids.astype("<u4")
            documents = batch.column("documents")
            size = batch.schema.field("ids").type.list_size
            begun = documents.flatten()
            places = (begun.field("place").to_numpy() + size * documents.value_parent_indices().to_numpy())
            read = 0
            for following, place in zip(begun.field("doc_id").to_pylist(), places.tolist(), strict=True):
                if start is not None:
                    yield doc_id, start, position + place - start, zlib.crc32(ids[read:place], crc)
                doc_id, start, crc, read = following, position + place, 0, place
            crc = zlib.crc32(ids[read:], crc)
            position += len(ids)
        if start is not None:
            yield doc_id, start, position - start, crc


def _open(path: str, write: bool = False):
    """A file of a store that Arrow knows by its address, or of a shared folder."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path)
    if not write:
        return pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, size: int = 1024) -> None:
    """Write the ids of ``docs`` (doc_id, text) under ``path``, in ascending doc_id order.

    Each document is the ids of its text, none if it is NULL or empty, and then
    ``end_id``. A NULL doc_id comes first; rows that repeat a doc_id stand in a
    fixed order. Special tokens that a text spells out get their own id.
    ``path`` must be reachable for every executor, as a full address such as
    ``file:///shared/run``. Other columns are ignored.

    Rows are split by ranges of doc_id and every task writes one file, under a
    name of its own attempt; the table ``{path}/files`` names the files of the
    attempts that counted, so repeated tasks do no harm."""
    folder = path if "://" in path else "file://" + path.removeprefix("file:")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, inside = word_encoder(tokenizer), None, False
        part = TaskContext.get().partitionId()
        name = f"{folder}/sequences/{part:06}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if writer is None and len(batch):
                sink = _open(name, write=True)
                writer = SequenceWriter(sink, size, encoder.dtype)
            doc_ids = iter(batch.column(0).to_pylist())
            for ids, ends in encoder.rows(batch.column(1), end_id) if len(batch) else ():
                begins = ends[ends < len(ids)].tolist()
                for position in begins if inside or not len(ids) else [0, *begins]:
                    writer.begin(next(doc_ids), position)
                inside = len(ids) > ends[-1] if len(ends) else inside or len(ids) > 0
                writer.add(ids)
        if writer:
            writer.close()
            sink.close()
            yield pa.record_batch([[part], [name], [writer.documents], [writer.tokens]],
                                  names=["part", "file", "documents", "tokens"]).cast(
                pa.schema([("part", pa.int32()), ("file", pa.string()),
                           ("documents", pa.int64()), ("tokens", pa.int64())]))

    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, _FILES).write.parquet(f"{path}/files"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``: doc_id, start (ids of
    all documents before it), n_tokens, ids_crc32, file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids, starts, sizes, sums = zip(*SequenceFile(_open(name)).documents(), strict=True)
                yield pa.record_batch([
                    pa.array(doc_ids, pa.int64()), pa.array(np.array(starts, np.int64) + before),
                    pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                    pa.array([name] * len(sizes), pa.string())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "file"])

    files = spark.read.schema(_FILES).parquet(f"{path}/files")
    # One row per file, so their order needs no split.
    placed = files.select("file", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, file string")

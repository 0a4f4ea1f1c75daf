"""Token files: exact round trips, random access and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storelytics.llm import token_files
from storelytics.llm.token_files import SequenceFile, SequenceWriter, WordEncoder

_TEXTS = ["Hello world", None, "", " \n ", "don 't  étude   İstanbul ΣΑΣ", "<|endoftext|> a<|startoftext|>b",
          "漢字かな交じり", "x" * 5000, "1234 ,.!? " * 50, "ends with space "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_files.default_tokenizer())


def _ids(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("block", [8, 1 << 22])
def test_words_encode_as_whole_texts_do(library, monkeypatch, block):
    monkeypatch.setattr(token_files, "_BLOCK", block)
    blocks = list(WordEncoder(token_files.default_tokenizer()).rows(pa.array(_TEXTS, pa.string()), 1))
    assert np.concatenate([ids for ids, _ in blocks]).tolist() == [i for t in _TEXTS for i in _ids(library, t)]
    assert sum(len(ends) for _, ends in blocks) == len(_TEXTS)


def test_random_access_copies_nothing(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_SEQUENCES", 3)
    path, ids = str(tmp_path / "x.arrow"), np.arange(77, dtype="<u2")
    with pa.OSFile(path, "wb") as sink:
        writer = SequenceWriter(sink, 8, ids.dtype)
        for doc_id, (start, end) in enumerate([(0, 1), (1, 30), (30, 77)]):
            writer.begin(doc_id, 0)
            writer.add(ids[start:end])
        writer.close()
    allocated = pa.total_allocated_bytes()
    file = SequenceFile(path)
    assert len(file) == 10
    for i in range(10):
        sequence, mask = file[i]
        own = ids[8 * i:8 * i + 8]
        assert sequence[:len(own)].tolist() == own.tolist() and not sequence.flags.owndata
        assert mask.to_pylist() == [k < len(own) for k in range(8)]
    assert pa.total_allocated_bytes() == allocated
    with pytest.raises(IndexError):
        file[10]
    assert [d[:3] for d in file.documents()] == [(0, 0, 1), (1, 1, 29), (2, 30, 47)]


def test_files_give_back_every_document(spark, tmp_path, library):
    # Made-up rows: a NULL and a repeated id, repeated rows, a clashing extra column.
    rows = [(n * 7 % 50, _TEXTS[n % len(_TEXTS)], "x") for n in range(50)]
    rows += [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, token_files.default_tokenizer(), size=16)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array(_ids(library, text), "<u4")
        expected.append((-1 if doc_id is None else doc_id, len(ids), zlib.crc32(ids)))
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in found]
    assert sorted(got) == sorted(expected) and [g[0] for g in got] == sorted(e[0] for e in expected)
    assert [r.start for r in found] == [sum(g[1] for g in got[:k]) for k in range(len(got))]


def test_no_documents_make_no_files(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path,
                                  token_files.default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0

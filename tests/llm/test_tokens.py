"""Encoding, packing and token files against the tokenizer libraries."""

import base64
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import packing
from orderlens.llm.chunked_bpe import codec, decode_documents, encode_documents
from orderlens.llm.packing import Capacity, best_fit, pack_documents, sequences
from orderlens.llm.subwords import BYTE_LEVEL_PATTERN, SubwordEncoder, tokenizer_file
from orderlens.llm.token_files import SequenceReader, read_tokens, write_tokens
from orderlens.llm.workspace import new_folder

ODD = [
    None, "", " ", "  a  b ", "a\n b\n\n  c\t d", "it's I'LL we've '  's", "café café ́x", "ΑΣ ΑΣΑ", "x\x1c y \x1f z", "<|endoftext|> a<|endoftext|>b",
    "1234 12a ５６ Ⅷ", "日本語 テスト　全角", "a\xa0 b c", "\r\n \r\n", "emoji 👩‍👩‍👧 🏽x", "İstanbul", "tail  ", "\x00 \x00", "ﬁ ǅ ß", "-" * 300, " " * 90 + "x",
]


def texts():
    rng = random.Random(1)
    words = ["der", "Fluß", "l'été", "river,", "42", "it's", "\n", "", "stone.\nThen", "naïve", "...", "don't"]
    return ODD + [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 40, 700, 3000)]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_change_nothing(file):
    path = tokenizer_file(file)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    own = SubwordEncoder(path)
    for text in texts() * 2:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("choose,weights", [("norm", (1, 0, 0)), ("norm", (1, 0.3, 0.5)), ("dot", (1, 1, 1))])
def test_every_capacity_holds(choose, weights):
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 500)
    capacity = Capacity(100, 4, 6000 + 4000, weights, choose)
    number, offset = best_fit(lengths, capacity)
    for b in range(number.max() + 1):
        held = lengths[number == b]
        assert held.sum() <= 100 and len(held) <= 4 and (held**2).sum() <= 10_000
        order = np.argsort(offset[number == b])
        assert offset[number == b][order].tolist() == (np.cumsum(held[order]) - held[order]).tolist()
    if weights == (1, 0, 0):
        assert number.max() + 1 <= 1.1 * max(lengths.sum() / 100, len(lengths) / 4)


def test_packed_documents(spark, documents):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    made = documents(list(enumerate(texts())))
    packed = pack_documents(made, path, 1, Capacity(tokens=512, documents=512, attention=512**2), keep_ids=True)
    rows = packed.collect()
    of_doc, places = defaultdict(list), defaultdict(list)
    for r in rows:
        of_doc[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(of_doc[doc], key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), 512))
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for taken in places.values():
        at = 0
        for offset, length in sorted(taken):
            assert offset == at
            at += length
        assert at <= 512
    assert len(places) <= sum(r.length for r in rows) // 512 + 2
    whole = {r.sequence_id: r for r in sequences(packed).collect()}
    assert all(len(whole[s].ids) == 4 * sum(n for _, n in taken) for s, taken in places.items())
    assert pack_documents(made.limit(0), path).count() == 0


def test_checksums_are_of_the_packed_ids(spark, documents, scratch, monkeypatch):
    documents([(1, "one two"), (2, None)]).write.parquet(f"{scratch}/documents.parquet")
    whole = packing.packed_documents(spark, scratch)
    assert "ids" not in whole.columns and {r.ids_crc32 for r in whole.where("doc_id = 2").collect()} == {zlib.crc32(np.array([1], "<u4").tobytes())}
    pack = packing.pack
    monkeypatch.setattr(packing, "pack", lambda *a: pack(*a).withColumn("ids", F.lit(b"changed")))
    assert {r.ids_crc32 for r in packing.packed_documents(spark, scratch).collect()} == {zlib.crc32(b"changed")}


def test_files_give_ids_back(spark, documents):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    made = list(enumerate(texts()))
    index = write_tokens(documents(made[::-1]), new_folder(spark, "test"), path, length=64)
    got = {r.doc_id: r for r in read_tokens(index).collect()}
    start = 0
    for doc, text in made:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    row = index.where("doc_id = 5").first()
    reader = SequenceReader(row.file)
    assert reader.tokens(row["at"], row.n_tokens).tolist()[-1] == 0 and len(reader.sequence(0)) == 64
    assert read_tokens(write_tokens(documents(made[:1]).limit(0), new_folder(spark, "test"), path)).count() == 0


@pytest.mark.parametrize("chunk,overlap", [(32_768, 512), (50, 12), (7, 3)])
def test_chunks_change_nothing(spark, documents, chunk, overlap):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    made = list(enumerate(texts()))
    got = {r.doc_id: r for r in decode_documents(encode_documents(documents(made), path, chunk, overlap), path).collect()}
    assert len(got) == len(made)
    for doc, text in made:
        assert np.frombuffer(got[doc].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[doc].decoded) == (text or "").encode()
    twice = documents([(1, "b c " * 40), (1, "b c " * 40), (1, None), (None, "d" * 99)])
    assert encode_documents(twice, path, chunk, overlap).count() == 4
    assert os.path.exists(path) and codec(path) is codec(path)

"""BPE against the tiktoken library, exact round trips, and packing against its rules."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from qalam.llm.byte_bpe import RANKS_FILE, decode_documents, encode_and_decode, encode_documents, load_codec, parse_ranks
from qalam.llm.packing import assemble_sequences, pack_documents, plan_packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), RANKS_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no vocabulary")


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as file:
        ranks = parse_ranks(file.read())
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.text(max_size=60), st.text(alphabet="aA  \n\t\x1c\x85é漢🙂'sdlret0²%-_", max_size=40)), max_size=8))
def test_encoding_equals_the_library_and_decodes_back(library, texts):
    codec = load_codec(PATH)
    for text, ids in zip(texts, codec.encode_batch(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert "".join(codec.decode_stream(ids, step=2)) == text


def test_one_process_gives_what_two_steps_give(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, ""), (3, None), (None, "é 漢")], "doc_id long, text string")
    steps = sorted(map(str, decode_documents(encode_documents(docs, PATH), PATH).collect()))
    assert sorted(map(str, encode_and_decode(docs, PATH).collect())) == steps and len(steps) == 5


def test_long_texts_and_special_strings(library):
    codec = load_codec(PATH)
    texts = ["ab" * 200_000, "<|endoftext|>", " " * 3000 + "x", "", None]
    for text, ids in zip(texts, codec.encode_batch(texts), strict=True):
        assert codec.token_bytes(ids.astype(np.int64)) == (text or "").encode()
        assert text is None or len(text) > 10_000 or ids.tolist() == library.encode_ordinary(text)


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 300), max_size=20))
def test_plans_place_every_piece_once_without_overlap(counts):
    used = defaultdict(list)
    for p in plan_packing(counts, 64):
        for rank in range(p.first_rank, p.last_rank + 1):
            k = rank - p.first_rank
            used[p.first_sequence + k // p.per_sequence].append((p.offset + k % p.per_sequence * p.length, p.length))
    assert sum(map(len, used.values())) == sum(counts.values())
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert sorted(used) == list(range(len(used)))


def test_packed_sequences_hold_every_document(spark, library):
    texts = ["a few words", None, "", "word " * 3000, "a few words", "x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = pack_documents(docs, PATH, capacity=256, end_id=50256, keep_ids=True)
    pieces = defaultdict(list)
    for row in packed.collect():
        pieces[row.doc_id].append((row.piece, row.start, np.frombuffer(row.token_ids, "<u4").tolist()))
    for i, text in enumerate(texts):
        joined = [x for _, _, ids in sorted(pieces[i]) for x in ids]
        assert joined == [*library.encode_ordinary(text or ""), 50256]
    sizes = [len(r.token_ids) // 4 for r in assemble_sequences(packed).collect()]
    assert max(sizes) <= 256 and len(sizes) == -(-sum(sizes) // 256)
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_the_pipeline_ends_in_sequences_with_their_tokens(spark, library, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(PATH))
    docs = spark.createDataFrame([(1, "a few words"), (2, "x")], "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert all(zlib.crc32(r.token_ids) == r.ids_crc32 for r in packed.collect())
    (sequence,) = assemble_sequences(packed).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [*library.encode_ordinary("a few words"), 2, *library.encode_ordinary("x"), 2]


@pytest.mark.parametrize(("asked", "used"), [("10000", "1000"), ("0", "1000"), ("200", "200")])
def test_masking_hands_python_few_texts_at_once(spark, asked, used):
    usual = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    spark.conf.set(corpus_pipeline.BATCH_ROWS, asked)
    try:
        # The address is made up for the test.
        docs = spark.createDataFrame([(1, "write to a@example.org"), (2, None)], "doc_id long, text string")
        masked = corpus_pipeline.mask_personal_data(spark, docs, "")
        assert {r.doc_id: r.text for r in masked.collect()} == {1: "write to [EMAIL]", 2: None}
        assert spark.conf.get(corpus_pipeline.BATCH_ROWS) == used
    finally:
        spark.conf.set(corpus_pipeline.BATCH_ROWS, usual)

"""Token records and packing: exact round trips against the tokenizer itself."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetcost.llm import jobs, packing, token_records
from fleetcost.llm.tokens import default_tokenizer, encode_documents
from fleetcost.session import scratch_path

SCHEMA = "doc_id long, text string, start string"
TEXTS = ["", None, "one two  three   four\n\n  five \n six", " leading", "trailing ", "word " * 3000, "ü€𝄞 mixed, don't!", "a\tb \x1c c", "x" * 5000,
         "end <|endoftext|> of", "gap  <|endoftext|>", "two spaces at the end  ", "line feed and space\n ", "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(100 - i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None)], SCHEMA)


def expected(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [0]


def test_cached_words_give_the_ids_of_the_whole_text():
    for _ in range(2):  # the second time from remembered words
        for text, ids in zip(TEXTS, encode_documents(TEXTS, default_tokenizer())):
            assert ids.tolist() == expected(text)


def test_records_round_trip_in_key_order(spark, docs):
    folder = scratch_path(spark, "records-test")
    token_records.write_token_records(docs, folder)
    rows = sorted(token_records.read_token_records(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["key"] for r in rows] == [None] + sorted(100 - i for i in range(len(TEXTS)))
    texts = {100 - i: t for i, t in enumerate(TEXTS)} | {None: "no id"}
    start = 0
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == expected(texts[r["key"]]) and r["start"] == start
        start += len(ids)
    shuffled = [r["key"] for r in token_records.read_token_records(spark, folder, shuffle_seed=1).collect()]
    assert sorted(shuffled, key=str) == sorted((r["key"] for r in rows), key=str) and shuffled != [r["key"] for r in rows]


def test_damage_is_noticed():
    record = token_records.frame(5, np.array([1, 2, 3], "<u2"))
    assert token_records.unframe(record)[1].tolist() == [1, 2, 3]
    for at in (0, 9, 15, len(record) - 1):
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bytes(damaged))


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    folder = scratch_path(spark, "records-test")
    token_records.write_token_records(none, folder)
    assert token_records.read_token_records(spark, folder).count() == 0
    assert packing.pack(packing.token_pieces(none), ["doc_id", "piece"]).count() == 0


def test_packing_places_every_piece_once_and_without_gaps(spark, docs):
    packed = packing.pack(packing.token_pieces(docs, capacity=64), ["doc_id", "piece"], capacity=64)
    rows = packed.collect()
    texts = {100 - i: t for i, t in enumerate(TEXTS)} | {None: "no id"}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for key, pieces in by_doc.items():
        pieces.sort(key=lambda r: r["piece"])
        ids = b"".join(r["ids"] for r in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == expected(texts[key])
        assert all(r["length"] == 64 for r in pieces[1:])
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    total = sum(r["length"] for r in rows)
    assert len(by_sequence) <= -(-total // 64) + 1
    joined = {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(packed).collect()}
    assert {k: zlib.crc32(v) for k, v in joined.items()} == {
        k: zlib.crc32(b"".join(r["ids"] for r in sorted(v, key=lambda r: r["offset"]))) for k, v in by_sequence.items()}


def test_sequences_hold_the_tokens_of_all_documents(spark, docs, tmp_path):
    texts = {100 - i: t for i, t in enumerate(TEXTS)} | {None: "no id"}
    found, checksums = {}, {}
    for r in corpus_pipeline.packed(spark, docs, "").collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == sum(p["length"] for p in r["pieces"]) <= packing.CAPACITY
        for p in r["pieces"]:
            piece = ids[p["offset"]:p["offset"] + p["length"]]
            found.setdefault(p["doc_id"], {})[p["start"]] = piece
            checksums[p["doc_id"], p["piece"]] = zlib.crc32(np.array(piece, "<u4").tobytes())
    assert {k: sum((v[s] for s in sorted(v)), []) for k, v in found.items()} == {k: expected(t) for k, t in texts.items()}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in jobs.packed_documents(spark, str(tmp_path)).collect()} == checksums


def test_equal_pieces_and_pieces_that_fit_nowhere(spark):
    rows = spark.createDataFrame([(1, 3)] * 5 + [(2, None), (3, 0), (4, 11)], "k long, length long")
    out = packing.pack(rows, ["k"], capacity=10)
    assert out.where("k > 1 AND sequence_id IS NULL").count() == 3
    assert out.where("k = 1").select("sequence_id", "offset").distinct().count() == 5
    assert out.where("k = 1").agg(F.count_distinct("sequence_id")).first()[0] == 2

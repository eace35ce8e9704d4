"""Dropping documents by key: no row is lost to the key filter or to a clashing column name."""

import os

import pytest

from tabflow.llm import exact_dedup, packing, quality_model, simhash, storage
from tabflow.llm.storage import stored, without


@pytest.mark.parametrize("most_bits", [64, storage.MOST_BITS])
def test_false_hits_lose_no_row(spark, monkeypatch, most_bits):
    monkeypatch.setattr(storage, "MOST_BITS", most_bits)  # 64 bits for 300 keys: nearly every row is a false hit
    docs = spark.createDataFrame([(i % 1000 if i else None, f"row {i}") for i in range(2000)], "doc_id long, text string")
    dropped = stored(docs.where("doc_id < 300").select("doc_id").distinct(), "test-dropped")
    repeated = stored(docs.where("doc_id >= 900").select("doc_id").distinct(), "test-repeated")
    got = sorted(r.doc_id or -1 for r in without(docs, dropped, repeated, ["doc_id"]).collect())
    assert got == sorted([-1] + 2 * list(range(300, 900)) + list(range(900, 1000)))


def test_own_columns_survive(spark):
    names = ["text_key", "quality_score", "part", "own", "earlier", "place"]
    made = [(i, f"word{i % 7} and more words of text {i % 7}.", *[f"{n} {i}" for n in names]) for i in range(20)]
    docs = spark.createDataFrame(made, ["doc_id", "text", *names])
    rows = {r[0]: r for r in made}

    def whole(out):
        return [tuple(r) for r in out.select("doc_id", "text", *names).collect()]

    assert sorted(whole(exact_dedup.drop_exact_duplicates(docs))) == [rows[i] for i in range(7)]
    assert all(r == rows[r[0]] for r in whole(simhash.drop_near_duplicates(docs)))
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    kept = quality_model.keep_good_documents(docs, labels, 0.0)
    assert sorted(whole(kept)) == sorted(made) and kept.columns == docs.columns
    pieces = packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    clash = stored(pieces.join(docs.drop("text"), "doc_id"), "test-clash")
    packed = packing.pack(clash)
    assert packed.columns == [*clash.columns, "sequence_id", "offset"]
    assert sorted(tuple(r) for r in packed.select("doc_id", *names).collect()) == sorted((r[0], *r[2:]) for r in made)

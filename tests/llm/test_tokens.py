"""Token ids, counts, files and packing against the tokenizer libraries."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from corpus import ODD_TEXTS, SCHEMA, by_id, documents

from deskmetrics.llm import piece_cache, queries
from deskmetrics.llm.encoders import bpe_encoder, default_tokenizer, merge_count, piece_counter
from deskmetrics.llm.packing import cut_documents, pack_pieces, plan_bins
from deskmetrics.llm.piece_cache import PieceCache, segments, word_cuts
from deskmetrics.llm.token_files import open_store, read_token_files, write_token_files

PARTS = [*"abcXYZ019 '  \n\t.,!?%&é́üßΣİﬁÅ漢字。가각한🙂👍🏽‍\xa0　▁\x00\x1c\x85<|>", "'s", "'re", " 'll", "<s>",
         "<|endoftext|>", "http://", "क़", "Ⅷ", "½", " of", "token ", "\r\n", "   "]


def odd_texts(n=3000):
    """Random strings, made up to hit every rule of the patterns."""
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.choice((0, 1, 2, 5, 30, 200)))) for _ in range(n)] + [t or "" for t in ODD_TEXTS]


def ids_of(name, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer(name))
    return [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    texts = odd_texts()
    assert [i.tolist() for i in bpe_encoder(default_tokenizer(name))(texts)] == ids_of(name, texts)


def test_counts_equal_the_library():
    import sentencepiece
    path = default_tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = odd_texts()
    assert list(piece_counter(path)(texts)) == [len(model.encode(t)) for t in texts]


def test_merging_takes_the_lowest_rank_first():
    ranks = {"bc": 1, "ab": 2, "abc": 3, "cd": 0}
    assert merge_count("abcd", ranks) == ["ab", "cd"]
    assert merge_count("aaaa", {"aa": 0}) == ["aa", "aa"]
    assert merge_count("", ranks) == []


def test_long_texts_are_cut_where_no_token_spans():
    text = " ".join(["alpha, beta 12"] * 300)
    parts = segments(text, 100)
    assert "".join(parts) == text and len(parts) > 5
    assert segments("x" * 1000, 100) == ["x" * 1000]


@pytest.mark.parametrize("most", [1 << 14, 1 << 20])
def test_a_full_cache_grows_or_starts_anew(monkeypatch, most):
    monkeypatch.setattr(piece_cache, "MOST_SLOTS", most)
    texts = [f"{i} {i * i}" for i in range(3000)]
    cache = PieceCache(word_cuts, lambda pieces: [list(p.encode()) for p in pieces], slots=1 << 14)
    assert [bytes(x.astype(np.uint8).tolist()).decode() for t in texts for x in cache([t])] == texts


def test_token_files_round_trip(spark, scratch):
    docs = documents(spark, ODD_TEXTS * 3).repartition(5)
    manifest = write_token_files(docs, default_tokenizer("word_bpe_49k.json"), scratch + "/files", 2, length=16)
    got = by_id(read_token_files(spark, manifest), "id")
    want = [[*ids, 2] for ids in ids_of("word_bpe_49k.json", [t or "" for t in ODD_TEXTS])] * 3
    assert [np.frombuffer(got[i]["ids"], "<u4").tolist() for i in range(len(want))] == want
    assert [got[i]["start"] for i in range(len(want))] == np.cumsum([0] + [len(w) for w in want])[:-1].tolist()
    for shard in spark.read.parquet(manifest).collect():
        with pa.memory_map(shard.path + ".arrow") as f:
            table = pa.ipc.open_file(f).read_all()
            assert table.schema.field("ids").type == pa.list_(pa.uint16(), 16)
            assert sum(map(sum, table["mask"].to_pylist())) == shard.n_tokens
    assert open_store("file:/some/folder")[1] == "/some/folder"


def test_no_documents_no_files(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    manifest = write_token_files(none, default_tokenizer("word_bpe_49k.json"), scratch + "/files", 2)
    assert read_token_files(spark, manifest).count() == 0
    assert pack_pieces(cut_documents(none, default_tokenizer("byte_bpe_50k.json"), 2, 8), 8).count() == 0


def test_counts_of_odd_documents(spark):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=default_tokenizer("piece_bpe_32k.model"))
    rows = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).collect()}
    got = by_id(queries.document_tokens(spark, data_dir("odd")))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {
        i: (len(t.encode()), n := len(model.encode(t)), n > 4096) for i, t in rows.items()}


@pytest.mark.parametrize("capacity", [8, 64])
def test_packed_sequences_hold_every_token_once(spark, capacity):
    pieces = pack_pieces(cut_documents(documents(spark, ODD_TEXTS), default_tokenizer("byte_bpe_50k.json"), 2, capacity), capacity)
    bins, docs = defaultdict(list), defaultdict(dict)
    for r in pieces.collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= capacity and (r["piece"] == 0 or r["length"] == capacity)
        bins[r.sequence_id].append((r.offset, r["length"]))
        docs[r.doc_id][r.start] = ids
    for filled in bins.values():
        filled.sort()
        assert [o for o, _ in filled] == np.cumsum([0] + [n for _, n in filled])[:-1].tolist()
        assert sum(n for _, n in filled) <= capacity
    want = ids_of("byte_bpe_50k.json", [t or "" for t in ODD_TEXTS])
    assert [[t for s in sorted(docs[i]) for t in docs[i][s]] for i in range(len(want))] == [[*w, 2] for w in want]


@pytest.mark.parametrize("seed, pieces", [(0, 0), (1, 1), (2, 25), (3, 4000), (4, 100_000)])
def test_bins_reach_the_lower_bound(seed, pieces):
    rng = random.Random(seed)
    lengths = Counter(min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(pieces))
    plan = plan_bins(lengths, 1024)
    used = Counter()
    for filling, times in plan:
        assert sum(filling) <= 1024
        for s in filling:
            used[s] += times
    assert used == lengths
    assert sum(t for _, t in plan) <= -(-sum(s * n for s, n in lengths.items()) // 1024) + 1


def test_small_packings_are_optimal():
    assert sum(t for _, t in plan_bins({6: 2, 5: 2, 4: 2, 3: 3, 2: 2}, 10)) == 5   # 43 tokens
    assert sum(t for _, t in plan_bins({7: 3}, 10)) == 3


def test_query_checksums(spark):
    rows = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).collect()}
    got = by_id(queries.token_file_index(spark, data_dir("sf0.001")))
    at = 0
    for i, ids in zip(sorted(rows), ids_of("word_bpe_49k.json", [rows[i] for i in sorted(rows)])):
        ids = np.array([*ids, 2], "<u4")
        assert tuple(got[i])[1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_packed_corpus_holds_its_tokens(spark):
    import corpus_pipeline
    docs = documents(spark, ["one two three", "four five", "word " * 3000])
    encode = bpe_encoder(default_tokenizer("byte_bpe_50k.json"))
    want = {r.doc_id: [*next(iter(encode([r.text]))).tolist(), corpus_pipeline.END_ID] for r in docs.collect()}
    got = {}
    for r in corpus_pipeline.pack(spark, docs, "").orderBy("doc_id", "piece").collect():
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert got == want

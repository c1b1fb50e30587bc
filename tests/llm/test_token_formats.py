"""Token shards and piece encoding against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from storeweek.llm import piece_codec, token_shards


@pytest.mark.parametrize("n", [0, 1, 7, 70_000])
def test_wavelet_matrix_answers_like_a_list(n):
    ids = np.random.default_rng(n).integers(0, 900, n).astype(np.uint32)
    shard = token_shards.WaveletMatrix(token_shards.WaveletMatrix.pack(ids))
    assert (shard.ids() == ids).all()
    for at in random.Random(n).sample(range(n), min(n, 5)):
        token = int(ids[at])
        before = int((ids[:at] == token).sum())
        assert shard.access(at) == token
        assert shard.count(token, at) == before
        assert shard.locate(token, before) == at
        assert shard.count(token) == (ids == token).sum()
    assert shard.count(1 << 20) == 0


def test_shards_hold_what_the_tokenizer_gives(spark, odd, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    token_shards.write_token_shards(odd, str(tmp_path / "shards"), path, shard_tokens=500)
    got = token_shards.read_token_shards(spark, str(tmp_path / "shards")).orderBy("start").collect()
    library = Tokenizer.from_file(path)
    ids = {}
    for row in odd.select("doc_id", "text").collect():
        found = library.encode(row.text or "", add_special_tokens=False).ids + [0]
        ids.setdefault(row.doc_id, []).append((len(found), zlib.crc32(np.array(found, "<u4").tobytes())))
    start = 0
    for row in got:
        assert row.start == start
        ids[row.doc_id].remove((row.n_tokens, row.ids_crc32))
        start += row.n_tokens
    assert not any(ids.values())
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda x: (x is not None, x))


def test_no_documents_give_no_shards(spark, odd, tokenizers, tmp_path):
    token_shards.write_token_shards(odd.limit(0), str(tmp_path / "none"), os.path.join(tokenizers, "byte_bpe_50k.json"))
    assert token_shards.read_token_shards(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("size", [40, 97])
def test_chunks_join_to_the_encoding_of_the_whole(tokenizers, size):
    codec = piece_codec.codec(os.path.join(tokenizers, "piece_bpe_32k.model"))
    draw = random.Random(size)
    for _ in range(60):
        text = "".join(draw.choices("abtheion  \né日", k=draw.randint(1, 400)))
        whole, chunks = " " + text, []
        for s in range(0, len(whole), size):
            window = whole[max(0, s - 2 * piece_codec.REACH) : s + size + piece_codec.REACH]
            chunks.append(piece_codec.Chunk(codec, window, min(s, 2 * piece_codec.REACH), min(size, len(whole) - s), s + size >= len(whole)))
        cuts = piece_codec.settle([x.matrix() for x in chunks])
        assert np.concatenate([x.ids(*c) for x, c in zip(chunks, cuts, strict=True)]).tolist() == codec.model.encode(text)


def test_encoding_equals_the_librarys_and_decodes_back(odd, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    got = piece_codec.decode_documents(piece_codec.encode_documents(odd, path), path).collect()
    model = piece_codec.codec(path).model
    want = [(r.doc_id, model.encode(r.text or ""), r.text or "") for r in odd.select("doc_id", "text").collect()]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.ids, r.text)) for r in got)

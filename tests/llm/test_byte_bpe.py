import pytest
import tiktoken

from feedhouse.llm.byte_bpe import SPLIT, ByteBpe, decode_ids, encode_texts, load_vocabulary, token_digests


@pytest.fixture(scope="module")
def tokenizer():
    return load_vocabulary()


def reference(tokenizer):
    ranks = dict(zip(tokenizer.tokens, tokenizer.ranks.tolist()))
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def found(tokenizer, texts):
    ids, ends = tokenizer.encode(texts)
    return [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]


def test_every_character_is_encoded_as_by_tiktoken(tokenizer):
    blocks = ["".join(chr(c) for c in range(k, k + 64) if not 0xD800 <= c < 0xE000) for k in range(0, 0x40000, 64)]
    texts = blocks + ["﻿x"] + [" 1".join(b) for b in blocks[:1000]]
    assert found(tokenizer, texts) == reference(tokenizer).encode_ordinary_batch(texts)


def test_odd_texts_are_encoded_as_by_tiktoken(tokenizer):
    texts = ["", " " * 50_000, "a" * 50_000, "don't  stop\n\n  now", "<unk> ▁word <|endoftext|>", "\x00\x00", "größer 😀 ไทย", "same same"]
    assert found(tokenizer, [None, *texts]) == [[], *reference(tokenizer).encode_ordinary_batch(texts)]


def test_a_token_that_no_merge_leads_to():
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"xy": 300}
    tokenizer = ByteBpe(ranks)
    texts = ["abc", "abcd xy", "xy"]
    assert found(tokenizer, texts) == reference(tokenizer).encode_ordinary_batch(texts) == [[256], [97, 98, 99, 100, 32, 300], [300]]


def test_tables_go_there_and_back(spark, tokenizer):
    rows = [(1, "a text", 0), (1, "a text", 0), (2, None, 0), (None, "é\n", 0), (3, "", 0), (4, "word " * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    back = decode_ids(encode_texts(docs, tokenizer), tokenizer).collect()
    assert sorted(map(str, back)) == sorted(str(type(back[0])(doc_id=i, text=t or "")) for i, t, _ in rows)
    assert token_digests(docs, tokenizer).where("n_tokens = 0").count() == 2
    assert token_digests(docs.limit(0), tokenizer).count() == 0

"""Byte-level byte-pair encoding of texts, and its decoding.

The vocabulary gives every token, a string of bytes, a rank. It is turned into a sentencepiece BPE model
without any training: each byte becomes one character, each token the piece of these characters, and its
score the negative rank, so that the merges come in the order of the ranks. The model leaves texts as they
are. A text is first cut by the vocabulary's split pattern and each part is encoded on its own. Decoding
joins the bytes behind the pieces.

A null text counts as empty and has no tokens. Spark deals out the texts; a Python worker keeps the parts
it has met, up to a bound, so that common words are encoded once.
"""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, pre_tokenizers

from feedhouse.llm.common import read
from feedhouse.llm.tokens import slices, with_columns

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The character that stands for byte b is FIRST + b: letters, which no model treats in a special way.
FIRST = 0x100
TO_PIECE = {b: FIRST + b for b in range(256)}
#: Token ids that a worker keeps for the parts of texts it has met.
KEPT_IDS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file (one base64 token and its rank a line)."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def as_piece(data: bytes) -> str:
    return data.decode("latin-1").translate(TO_PIECE)


def as_bytes(piece: str) -> bytes:
    return bytes(ord(c) - FIRST for c in piece)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece i + 1 is token i; piece 0 is the unknown one that every model needs."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.normalizer_spec.name = "identity"
    for setting in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
        setattr(model.normalizer_spec, setting, False)
    model.pieces.add(piece="<unk>", score=0, type=model.SentencePiece.UNKNOWN)
    for order, token in enumerate(tokens):
        model.pieces.add(piece=as_piece(token), score=-order)
    return model.SerializeToString()


def disputed_characters() -> frozenset[str]:
    """The characters that only one of the two regex engines used here counts as letters, numbers or space.

    Their Unicode versions differ, so one knows letters that are unassigned for the other. Planes above the
    third have none.
    """
    every, differ = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000)))), set()
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        others = pre_tokenizers.Split(Regex(f"[^{kind}]+"), "removed").pre_tokenize_str(every)
        differ |= set("".join(part for part, _ in others)) ^ set(regex.findall(kind, every))
    return frozenset(differ)


class _Numbers(dict):
    """Numbers the parts of texts in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self.new.append(part)
        self[part] = number = len(self)
        return number


class _Lists:
    """Many short lists in one array, to be joined in any order."""

    def __init__(self, lists: list, dtype):
        self.length = np.array([len(x) for x in lists], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.values = np.fromiter(chain.from_iterable(lists), dtype, int(self.length.sum()))

    def extend(self, other: _Lists) -> None:
        self.start = np.concatenate([self.start, other.start + len(self.values)])
        self.length = np.concatenate([self.length, other.length])
        self.values = np.concatenate([self.values, other.values])

    def join(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the lists with these numbers, one list after the other, and where each begins."""
        length = self.length[numbers]
        ends = np.concatenate([[0], np.cumsum(length)])
        return self.values[np.repeat(self.start[numbers] - ends[:-1], length) + np.arange(ends[-1])], ends


class ByteBpe:
    """Encodes and decodes lists of texts by the ranks of a vocabulary and its split pattern."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.tokens = sorted(ranks, key=ranks.get)
        self.ranks = np.array([ranks[t] for t in self.tokens], np.int32)
        self.split = split
        self.disputed = disputed_characters()
        self.model = serialise_model(self.tokens)
        self._load()

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("tokens", "ranks", "split", "disputed", "model")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._load()

    def _load(self) -> None:
        self._processor = SentencePieceProcessor(model_proto=self.model)
        self._parts = regex.compile(self.split)
        self._slow_parts = pre_tokenizers.Split(Regex(self.split), "isolated")
        pieces = [as_bytes(self._processor.id_to_piece(i + 1)) for i in range(len(self.tokens))]
        self._bytes = _Lists([pieces[i] for i in np.argsort(self.ranks)], np.uint8)
        self._place = np.sort(self.ranks)
        self._whole = {as_piece(t): i + 1 for i, t in enumerate(self.tokens)}
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._ids = _Numbers(), _Lists([], np.int32)

    def cut(self, text: str) -> list[str]:
        """The parts of ``text`` that are encoded separately.

        The faster engine cuts all texts but those with characters that are no letters yet for tiktoken.
        """
        if text.isascii() or self.disputed.isdisjoint(text):
            return self._parts.findall(text)
        return [part for part, _ in self._slow_parts.pre_tokenize_str(text)]

    def _encode_parts(self, parts: list[str]) -> _Lists:
        """A part that is a token as it stands is that token, also if no merges lead to it."""
        pieces = [as_piece(p.encode()) for p in parts]
        found = self._processor.encode(pieces, out_type=int, num_threads=1)
        whole = [[w] if (w := self._whole.get(p)) else ids for p, ids in zip(pieces, found)]
        lists = _Lists(whole, np.int32)
        lists.values = self.ranks[lists.values - 1]
        return lists

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in one array, and where each text's begin (and the end)."""
        if len(self._ids.values) > KEPT_IDS:
            self._forget()
        parts = [self.cut(t) if t else [] for t in texts]
        ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(parts)), np.int64, ends[-1])
        if self._numbers.new:
            self._ids.extend(self._encode_parts(self._numbers.new))
            self._numbers.new = []
        ids, starts = self._ids.join(numbers)
        return ids, starts[ends]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes behind the ids of each text; they are whole characters only if the ids are."""
        data, starts = self._bytes.join(np.searchsorted(self._place, ids))
        data, cuts = data.tobytes(), starts[ends]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def load_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> ByteBpe:
    """The tokenizer of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return ByteBpe(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def encode_texts(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``; other columns are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches):
        for part in slices(batches):
            ids, ends = shared.value.encode(part.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), ids)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": lists})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """(doc_id, text) of what ``encode_texts`` returned. Bytes that are no UTF-8 give the replacement character."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches):
        for batch in batches:
            ids = batch.column("ids")
            ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            found = shared.value.decode(ids.flatten().to_numpy(), ends.astype(np.int64))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "text": pa.array([x.decode(errors="replace") for x in found], pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Number of tokens of each text, and digests of its ids and of the bytes that they decode to.

    The ids are hashed as little-endian unsigned 32-bit numbers. Encoding and decoding share one pass, so that the ids
    never leave the worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def digest(batches):
        for part in slices(batches):
            ids, ends = shared.value.encode(part.column("text").to_pylist())
            raw = ids.astype("<u4").tobytes()
            yield with_columns(part.select(["doc_id"]), {
                "n_tokens": np.diff(ends),
                "ids_sha256": [hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(ends, ends[1:])],
                "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in shared.value.decode(ids, ends)]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, with the vocabulary that TOKENIZER_DIR holds."""
    return token_digests(read(spark, folder, "documents"), load_vocabulary())

"""SentencePiece encoding and decoding of whole texts with the tokenizers library.

The model file is parsed here and rebuilt as a tokenizers model: its
normaliser, the space marker, unigram scores or BPE merges, and byte fallback.
Pieces of most models never reach over a space, so a text's encoding is that
of its space-led words one after another, and each distinct word of a batch is
encoded once. Every such word is also encoded by the sentencepiece library, as
is the original of each text that the normaliser changes, and documents report
whether both agree.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from circula.llm.batches import strings, text_slices
from circula.sources.tables import table_path

MARK = "▁"
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, BYTE = 2, 3, 6  # piece types besides normal (1), user-defined (4) and unused (5)

# More text at once repeats more words, which are encoded once; this much takes about 70 MB.
SLICE_BYTES = 2 * 1024 * 1024


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    types: list[int] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append(piece.get(1, b"").decode())
                model.scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
                model.types.append(piece.get(3, 1))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.dummy_prefix, model.trim_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        return model

    def tokenizer(self) -> Tokenizer:
        """The model without its normaliser, for texts with marked spaces."""
        unknown = self.types.index(UNKNOWN)
        if self.kind == UNIGRAM:
            return Tokenizer(models.Unigram(list(zip(self.pieces, self.scores)), unknown, self.byte_fallback))
        ids = {p: i for i, p in enumerate(self.pieces)}
        merges = []
        for piece, score, kind in zip(self.pieces, self.scores, self.types):
            if kind not in (UNKNOWN, CONTROL, BYTE):
                pairs = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids]
                merges += [(-score, ids[a], ids[b], (a, b)) for a, b in pairs]
        merges = [pair for *_, pair in sorted(merges)]
        return Tokenizer(models.BPE(ids, merges, unk_token=self.pieces[unknown], fuse_unk=True, byte_fallback=self.byte_fallback))

    def normalizer(self) -> normalizers.Normalizer | None:
        """The changes to a text before its spaces are marked."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trim_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex(r"\A | \z"), "")]
        return normalizers.Sequence(steps) if steps else None

    def splits_at_spaces(self) -> bool:
        """True if no piece goes on over a space, so that words encode independently."""
        return MARK in self.pieces and not any(re.search(f"[^{MARK}]{MARK}", p) for p in self.pieces)


class Codec:
    """Encodes and decodes lists of texts; ids are held flat, with offsets per text."""

    def __init__(self, data: bytes):
        self.model = PieceModel.parse(data)
        self.tokenizer = self.model.tokenizer()
        self.normalizer = self.model.normalizer()
        self.words = self.model.dummy_prefix and self.model.splits_at_spaces()
        self.leads = np.array([p.startswith(MARK) for p in self.model.pieces])
        self.peer = sentencepiece.SentencePieceProcessor(model_proto=data)
        as_bytes = {UNKNOWN: lambda p: " ⁇ ".encode(), CONTROL: lambda p: b"", BYTE: lambda p: bytes([int(p[3:5], 16)])}
        self.bytes = pa.array([as_bytes.get(t, lambda p: p.replace(MARK, " ").encode())(p)
                               for p, t in zip(self.model.pieces, self.model.types)], pa.large_binary())

    def normalize(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, offsets, and per text whether the sentencepiece library, given the text as it is, agrees.

        Texts whose spaces stand alone between words are encoded by distinct
        words, others as a whole. The library encodes batches on several threads.
        """
        given, texts = texts, [self.normalize(t) for t in texts]
        changed = [i for i, (a, b) in enumerate(zip(given, texts)) if a != b]
        texts = pa.array(texts, pa.large_string())
        odd = pc.match_substring_regex(texts, f"^$|^ |  | $|{MARK}") if self.words else pa.array([True] * len(texts), pa.bool_())
        plain = texts.filter(pc.invert(odd))
        split = pc.split_pattern(plain, " ")
        words = split.flatten().dictionary_encode()
        coded, same = self._encode_words(words.dictionary.to_pylist())
        tokens = coded.take(words.indices)
        by_word = split.offsets.to_numpy()
        wrong = np.r_[0, np.cumsum(~same[words.indices.to_numpy()])][by_word]

        whole = texts.filter(odd).to_pylist()
        lead = MARK if self.model.dummy_prefix else ""
        marked = [lead + t.replace(" ", MARK) if t else "" for t in whole]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
        agrees = [a == b for a, b in zip(ids, self.peer.encode(whole, num_threads=1))]

        lists = pa.LargeListArray.from_arrays(pa.array(tokens.offsets.to_numpy()[by_word]), tokens.values)
        order = np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"))
        lists = pa.concat_arrays([lists, pa.array(ids, lists.type)]).take(pa.array(order))
        ids, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        agrees = np.r_[wrong[1:] == wrong[:-1], np.array(agrees, bool)][order]
        for i, peer in zip(changed, self.peer.encode([given[i] for i in changed], num_threads=1)):
            agrees[i] = np.array_equal(ids[offsets[i]:offsets[i + 1]], peer)
        return ids, offsets, agrees

    def _encode_words(self, words: list[str], at_once: int = 1000) -> tuple[pa.LargeListArray, np.ndarray]:
        """Ids of each word with its leading space, and whether the other library agrees.

        Words are encoded in rows of many, and cut at the pieces with a space marker.
        """
        rows = [words[i:i + at_once] for i in range(0, len(words), at_once)]
        coded = self.tokenizer.encode_batch_fast([MARK + MARK.join(r) for r in rows], add_special_tokens=False)
        own = [np.array(e.ids, np.int32) for e in coded]
        peers = [np.array(ids, np.int32) for ids in self.peer.encode([" ".join(r) for r in rows], num_threads=1)]
        same = np.ones(len(words), bool)
        for i, (a, b) in enumerate(zip(own, peers)):
            if not np.array_equal(a, b):
                a, b = (np.split(x, np.flatnonzero(self.leads[x])[1:]) for x in (a, b))
                same[i * at_once:i * at_once + len(a)] = [np.array_equal(x, y) for x, y in zip(a, b)]
        ids = np.concatenate(own) if own else np.empty(0, np.int32)
        offsets = np.r_[np.flatnonzero(self.leads[ids]), len(ids)]
        return pa.LargeListArray.from_arrays(pa.array(offsets.astype(np.int64)), pa.array(ids)), same

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of flat ids; broken UTF-8 gives replacement characters."""
        taken = self.bytes.take(pa.array(ids))
        data = taken.buffers()[2]
        ends = np.frombuffer(taken.buffers()[1], np.int64)[:len(taken) + 1][offsets]
        data = memoryview(data) if data is not None else memoryview(b"")
        texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
        return [t.removeprefix(" ") for t in texts] if self.model.dummy_prefix else texts


@lru_cache(maxsize=4)
def codec(data: bytes) -> Codec:
    """One codec per model and Python process."""
    return Codec(data)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """`(doc_id, tokens, n_tokens, agrees, restored)` for every row of `docs(doc_id, text)`.

    `agrees` tells whether the sentencepiece library gives the same ids, and
    `restored` whether decoding the ids gives the normalised text back. NULL
    and empty texts have no tokens. Repeated rows each give a row; other
    columns are ignored. The model file is read on the driver and sent along.
    """
    data = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(data)
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            texts = strings(part["text"])
            ids, offsets, agrees = pieces.encode(texts)
            restored = [a == pieces.normalize(b) for a, b in zip(pieces.decode(ids, offsets), texts)]
            tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], tokens, pa.array(np.diff(offsets)), pa.array(agrees), pa.array(restored, pa.bool_())],
                ["doc_id", "tokens", "n_tokens", "agrees", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, tokens array<int>, n_tokens long, agrees boolean, restored boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """`(doc_id, text)` from `encoded(doc_id, tokens)`; NULL tokens give the empty text."""
    data = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            lengths = pc.fill_null(pc.list_value_length(part["tokens"]), 0).to_numpy(zero_copy_only=False)
            offsets = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
            texts = codec(data).decode(part["tokens"].flatten().to_numpy(zero_copy_only=False), offsets)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "tokens").mapInArrow(run, "doc_id long, text string")


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Token ids of all documents, checked against a second library and decoded back."""
    return encode_documents(spark.read.parquet(table_path(location, "documents")), default_model())

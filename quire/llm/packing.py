"""Packing documents into token sequences of fixed length.

Each task keeps a fixed number of windows open. A document goes to the window
that it fills best. When it fits nowhere, its beginning completes the fullest
window, which is emitted, and the rest looks for a place again. At the end a
task joins its open windows into full sequences and at most one rest. The rests
of many tasks are joined in the same way; what is then left is cut into pieces
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quire.llm.common import read, stored
from quire.session import arrow_rows

TOKENIZER = "word_bpe_49k.json"
LENGTH = 4096
WINDOWS = 32
END_ID = 2
TASKS_JOINED = 256
ID_BYTES = 4
BETWEEN = b"\xff" * ID_BYTES  # stands between words; no token has this id
CACHED_WORDS = 250_000
TEXTS_SENT = 500  # at once to a Python worker: texts can be long, and JVM and worker both hold what is sent

PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit bytes, remembered word by word.

    For BPE tokenizers that lower-case, drop white space and mark word ends. The parts that the tokenizer's own pattern
    makes of new words are encoded together by its model. Words with rarer characters, where normalisation does more
    than lower-case, go through the whole tokenizer one by one.
    """

    _ODD = "[^!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff\n]"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_file(path)
        self._model = Tokenizer(self._whole.model)
        self._model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        stated = json.loads(self._whole.to_str())
        self._parts = regex.compile(stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n").findall
        odd = "|".join([self._ODD, *(re.escape(x["content"]) for x in stated["added_tokens"])])
        self._odd = re.compile(f"(?:{odd})").search
        suffix, vocabulary = stated["model"]["end_of_word_suffix"], self._whole.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._words: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}  # words known before these; those still in use come back
        self._known_parts: dict[str, bytes] = {"\n": BETWEEN}

    def _encode(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        text = b"\n".join(words).decode()
        if self._odd(text):
            for word in (odd := {w for w in text.split("\n") if self._odd(w)}):
                self._words[word.encode()] = self._encode(self._whole, word).tobytes()
            words = [w for w in words if w.decode() not in odd]
            text = b"\n".join(words).decode()
        parts = self._parts(text.lower())
        new = list(set(parts).difference(self._known_parts))
        for first in range(0, len(new), 1000):
            some = new[first : first + 1000]
            ids = self._encode(self._model, " ".join(some))
            held, start = ids.tobytes(), 0
            for part, end in zip(some, (np.flatnonzero(self._ends_word[ids]) + 1).tolist(), strict=True):
                self._known_parts[part] = held[ID_BYTES * start : ID_BYTES * end]
                start = end
        self._words.update(zip(words, b"".join(map(self._known_parts.__getitem__, parts)).split(BETWEEN)))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        split = [text.split() for text in texts]
        own = set().union(*split)
        if len(self._known_parts) > CACHED_WORDS:
            self._known_parts = {"\n": BETWEEN}
        if len(self._words) > CACHED_WORDS // 2:
            self._words, self._earlier = {}, self._words
        new = own.difference(self._words)
        back = new.intersection(self._earlier)
        self._words.update(zip(back, map(self._earlier.__getitem__, back)))
        self._learn(list(new - back))
        known = self._words.__getitem__
        return [b"".join(map(known, words)) for words in split]


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that later tasks know the words of earlier ones.

    It is kept in a module of its own: this one reaches every task as a new copy.
    """
    kept = vars(sys.modules.setdefault("kept_word_tokenizers", ModuleType("kept_word_tokenizers")))
    if path not in kept:
        kept[path] = WordTokenizer(path)
    return kept[path]


class Packer:
    """Places documents into windows; ``done`` holds rows of emitted sequences until they are taken."""

    def __init__(self, first_sequence: int, length: int = LENGTH, windows: int = WINDOWS):
        self._next, self._length, self._windows = first_sequence, length, windows
        self._open: list[tuple[int, list[tuple]]] = []  # (tokens, pieces)
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, tokens, ids in pieces:
            size = len(ids) // ID_BYTES
            self.done.append((doc, start, size, tokens, self._next, offset, ids))
            offset += size
        self._next += 1

    def add(self, doc: object, ids: bytes, start: int = 0, tokens: int | None = None) -> None:
        tokens = len(ids) // ID_BYTES if tokens is None else tokens
        while ids:
            size = len(ids) // ID_BYTES
            if size >= self._length:
                self._emit([(doc, start, tokens, ids[: ID_BYTES * self._length])])
                start, ids = start + self._length, ids[ID_BYTES * self._length :]
                continue
            best = max((x for x in range(len(self._open)) if self._open[x][0] + size <= self._length),
                       key=lambda x: self._open[x][0], default=None)
            if best is None and len(self._open) < self._windows:
                self._open.append((size, [(doc, start, tokens, ids)]))
                return
            if best is None:
                fullest = max(range(len(self._open)), key=lambda x: self._open[x][0])
                filled, pieces = self._open.pop(fullest)
                room = self._length - filled
                self._emit([*pieces, (doc, start, tokens, ids[: ID_BYTES * room])])
                start, ids = start + room, ids[ID_BYTES * room :]
                continue
            filled, pieces = self._open[best]
            pieces.append((doc, start, tokens, ids))
            self._open[best] = (filled + size, pieces)
            if filled + size == self._length:
                self._emit(self._open.pop(best)[1])
            return

    def join(self) -> list[tuple]:
        """Join the open windows, the fullest first, into full sequences; return the pieces of the rest."""
        pieces, self._open = [p for _, ps in sorted(self._open, key=lambda x: -x[0]) for p in ps], []
        return self._cut(pieces, self._length)

    def _cut(self, pieces: Iterable[tuple], length: int) -> list[tuple]:
        held, size = [], 0
        for doc, start, tokens, ids in pieces:
            while ids:
                part = ids[: ID_BYTES * (length - size)]
                held.append((doc, start, tokens, part))
                start, ids = start + len(part) // ID_BYTES, ids[len(part) :]
                size += len(part) // ID_BYTES
                if size == length:
                    self._emit(held)
                    held, size = [], 0
        return held

    def finish(self, pieces: list[tuple]) -> None:
        """Emit ``pieces`` in sequences whose lengths are powers of two."""
        while pieces:
            size = sum(len(p[-1]) for p in pieces) // ID_BYTES
            part, kept = 1 << (size.bit_length() - 1), self._next
            rest = self._cut(pieces, part)
            assert self._next == kept + 1
            pieces = rest


def _first_sequence(task: int) -> int:
    return task << 40


def pack(docs: DataFrame, tokenizer: str, end_id: int = END_ID, length: int = LENGTH,
         text: str = "text") -> DataFrame:
    """Pieces of documents in sequences: (doc_id, start, length, doc_tokens, sequence_id, offset, ids).

    ``tokenizer`` is a file that every executor can read. ``ids`` holds unsigned little-endian 32-bit token ids; every
    document ends with ``end_id``, so null and empty texts give one token. Rows that repeat are packed as often as they
    stand there. Other columns are not carried along. Spark writes the sequences to the shared folder before it
    joins the rests, so that no text is tokenized twice.
    """
    doc_type = docs.schema["doc_id"].dataType
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        packer = Packer(_first_sequence(task), length)

        def rows(pieces: list[tuple], rest: bool) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [[]] * 7
            empty = [None] * len(pieces)
            values = [columns[0], *columns[1:6], empty if rest else columns[6], columns[6] if rest else empty]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, [id_type, *[pa.int64()] * 5, pa.binary(), pa.binary()])]
                + [pa.array([task] * len(pieces), pa.int64())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "rest_ids", "task"])

        id_type = None
        for batch in batches:
            id_type = batch["doc_id"].type
            ids, texts = batch["doc_id"].to_pylist(), batch[text].cast(pa.binary())
            for first in range(0, len(texts), 256):
                some = [t or b"" for t in texts.slice(first, 256).to_pylist()]
                for doc, encoded in zip(ids[first : first + 256], encode(some)):
                    packer.add(doc, encoded + end)
                if len(packer.done) >= 256:
                    yield rows(packer.done, False)
                    packer.done = []
        if id_type is not None:
            rest = packer.join()
            yield rows(packer.done, False)
            yield rows([(d, s, len(i) // ID_BYTES, t, 0, 0, i) for d, s, t, i in rest], True)

    names = [f"`{f.split()[0]}`" for f in PIECE.split(", ")]
    kind = doc_type.simpleString()
    with arrow_rows(docs.sparkSession, TEXTS_SENT):
        packed = stored(docs.select("doc_id", text).mapInArrow(run, f"doc_id {kind}, {PIECE}, rest_ids binary, task long"),
                        "packing")

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["task", "place"])
        packer = Packer((1 << 62) + _first_sequence(int(key[0])), length)
        ids = group["doc_id"].astype(object).where(group["doc_id"].notna(), None)
        packer.finish(packer._cut(zip(ids, group["start"], group["doc_tokens"], group["rest_ids"]), length))
        out = pd.DataFrame(packer.done, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        return out

    rests = (packed.where(F.col("rest_ids").isNotNull())
             .select("doc_id", "start", "doc_tokens", "rest_ids", "task", F.monotonically_increasing_id().alias("place"))
             .groupBy(F.floor(F.col("task") / TASKS_JOINED).alias("group"))
             .applyInPandas(join, f"doc_id {kind}, {PIECE}"))
    return packed.where(F.col("ids").isNotNull()).select("doc_id", *names).unionByName(rests)


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where the pieces of all documents lie in the packed sequences, each with the checksum of its ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return (pack(read(spark, folder, "documents"), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))

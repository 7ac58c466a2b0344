"""Byte-pair encoding of texts by a deterministic automaton over tokens, and decoding.

The automaton's states are the tokens read last, its arcs the tokens that may come next;
it accepts exactly the token sequences that merging gives.  It is built merge by merge.
At first every symbol may follow every other.  Merging u and v into w then adds an arc w
wherever an arc u leaves, lets the state behind w continue as the one behind v did, and
removes the arc v behind u.

With tens of thousands of tokens the transition table has billions of cells, of which
texts use few.  So a cell is filled when a text first needs it, by following these steps
back from the last one that touched the cell.  A word has one accepted path, which is its
encoding; the labels along a path are its text.

Only tokenizer files of this kind are read: BPE over bytes with an end-of-word suffix,
lower case, white space dropped.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.staging import read_corpus

TOKENIZER = "word_bpe_49k.json"

#: Pieces of text that a worker remembers; it starts afresh beyond that, so its memory is bounded.
REMEMBERED = 200_000

#: Longest piece remembered, in characters.
MEMORABLE = 64

WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
)


def _byte_characters() -> str:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


class Automaton:
    """Encodes and decodes by the merges of a tokenizer file's text."""

    def __init__(self, tokenizer: str):
        content = json.loads(tokenizer)
        model = content["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.labels = [""] * size
        for label, number in [*self.ids.items(), *self.special.items()]:
            self.labels[number] = label
        self.born = [-1] * size
        self.parts = [(-1, -1)] * size
        self.merged: dict[tuple[int, int], int] = {}
        for step, (left, right) in enumerate(model["merges"]):
            u, v = self.ids[left], self.ids[right]
            w = self.ids[left + right]
            self.merged[u, v], self.born[w], self.parts[w] = step, step, (u, v)
        #: The longest label, without its suffix, by its first four characters.
        self.reach: dict[str, int] = {}
        for label in self.ids:
            bare = label.removesuffix(self.suffix) or label
            self.reach[bare[:4]] = max(self.reach.get(bare[:4], 3), len(bare))
        self.cells: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.bytes = _byte_characters()
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def follows(self, state: int, token: int) -> bool:
        """Whether the state behind one token has an arc with the other."""
        cell = state * len(self.labels) + token
        if cell not in self.cells:
            if len(self.cells) > 4 * REMEMBERED:
                self.cells.clear()
            self.cells[cell] = self._built(state, token)
        return self.cells[cell]

    def _built(self, state: int, token: int) -> bool:
        """Follow the construction back to where the cell's value comes from."""
        before = len(self.merged)
        while True:
            if self.merged.get((state, token), before) < before:
                return False
            made, entered = self.born[token], self.born[state]
            if made < 0 and entered < 0:
                return True
            if made > entered:
                first, second = self.parts[token]
                if state == first == second:
                    return False
                token, before = first, made
            elif entered > made:
                state, before = self.parts[state][1], entered
            else:
                first, second = self.parts[token]
                state, token, before = second, first, made

    def path(self, word: str) -> list[int]:
        """The accepted path that spells a word, longer arcs tried first.

        A place in the word is left for good once nothing leads on from it: only one path
        leads to it, so no place is tried twice.
        """
        text = "".join(self.bytes[b] for b in word.encode())
        whole = self.ids.get(text + self.suffix)
        if whole is not None:
            return [whole]
        size, ids, reach = len(text), self.ids, self.reach
        taken, starts, dead = [], [], set()
        at, end = 0, min(size, reach.get(text[:4], 3))
        while at < size:
            while end > at:
                token = ids.get(text[at:end] if end < size else text[at:] + self.suffix)
                if token is not None and end not in dead and (not taken or self.follows(taken[-1], token)):
                    taken.append(token)
                    starts.append(at)
                    at, end = end, min(size, end + reach.get(text[end : end + 4], 3))
                    break
                end -= 1
            else:
                dead.add(at)
                taken.pop()
                at, end = starts.pop(), at - 1
        return taken

    def piece(self, piece: str) -> bytes:
        """The ids of a piece of normalised text as 32-bit integers, remembered for the next time.

        A piece is what stands between blanks: a word and the marks around it.
        """
        found = self.known.get(piece)
        if found is None:
            ids = [token for word in ([piece] if piece.isascii() and piece.isalpha() else WORDS.findall(piece)) for token in self.path(word)]
            found = array("i", ids).tobytes()
            if len(piece) <= MEMORABLE:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text.  Special tokens spelled out in it count as such."""
        parts = self.split.split(text) if self.split and "<" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            elif part:
                # Lower case letter by letter: a sigma has one small form wherever it stands.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend(map(self.piece, plain.replace("\n", " ").split(" ")))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The labels along a path, with blanks between them."""
        return " ".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=2)
def automaton(tokenizer: str) -> Automaton:
    """One automaton for each tokenizer and worker process."""
    return Automaton(tokenizer)


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's text; by default TOKENIZER in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def _mapped(docs: DataFrame, column: str, added: str, kind: T.DataType, convert) -> DataFrame:
    """``docs`` with a column made from another, an Arrow array at a time."""
    at = docs.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, convert(rows.column(at))], names=[*map(str, range(len(rows.columns))), "new"]
                )

    # Numbered while in Python, so that columns of docs may have any names.
    numbered = docs.toDF(*map(str, range(len(docs.columns))))
    schema = T.StructType([*numbered.schema, T.StructField("new", kind)])
    return numbered.mapInArrow(run, schema).toDF(*docs.columns, added)


def with_token_ids(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", path: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text.  Null and empty texts have none.

    The tokenizer file is read once and its text sent to every executor.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_text(path))

    def convert(texts: pa.Array) -> pa.Array:
        machine = automaton(sent.value)
        ids = [machine.encode(text or "") for text in texts.to_pylist()]
        places = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(ids)))

    return _mapped(docs, text_col, ids_col, T.ArrayType(T.IntegerType()), convert)


def with_decoded_text(docs: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded", path: str | None = None) -> DataFrame:
    """``docs`` with the text that token ids stand for, special tokens included; null ids give null."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_text(path))

    def convert(ids: pa.Array) -> pa.Array:
        machine = automaton(sent.value)
        return pa.array([None if row is None else machine.decode(row) for row in ids.to_pylist()], pa.string())

    return _mapped(docs, ids_col, text_col, T.StringType(), convert)


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of all ``documents`` and of the texts decoded from them."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    decoded = with_decoded_text(with_token_ids(docs).drop("text"))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

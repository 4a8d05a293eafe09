"""Byte-level BPE encoding and decoding of documents with a given vocabulary file.

A text is split into pieces (a word with its leading blank, a run of blanks, ...), and the
symbols of a piece are merged pair by pair, always the pair of lowest rank, the leftmost of
equal ones. A segment tree over the ranks of neighbouring pairs has that pair at its root; a
merge updates three of its leaves, so a piece of n bytes takes n log n steps however long
it is. Pieces seen before come from a cache of bounded size.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import documents, worker_state
from shelfwise.llm.words import pieces

# The split pattern that belongs to this kind of vocabulary, with Unicode's own white space.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
# Runs that no piece crosses: what follows a blank up to the next one, and runs of blanks.
BLANK = "\t-\r \x85\xa0  -     　"
CHUNK = f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"

# Entries in each half of a cache, and the longest text that is kept.
CACHED = 200_000
CACHED_LENGTH = 48


def merge(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge neighbouring symbols until no pair has a rank.

    ``ranks`` has the rank of a pair (a, b) at ``a << 32 | b``; ``merged`` the symbol that each rank makes.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    width = 1 << (n - 2).bit_length()
    none = len(merged) * n
    # Leaf i stands for the pair that symbol i starts, as rank * n + i: the least is the leftmost of lowest rank.
    tree = [none] * (2 * width)
    for i in range(n - 1):
        rank = ranks.get(symbols[i] << 32 | symbols[i + 1])
        if rank is not None:
            tree[width + i] = rank * n + i
    for node in range(width - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(i: int, value: int) -> None:
        node = width + i
        tree[node] = value
        node >>= 1
        while node:
            a, b = tree[2 * node], tree[2 * node + 1]
            least = a if a < b else b
            if tree[node] == least:
                break
            tree[node] = least
            node >>= 1

    while (root := tree[1]) < none:
        rank, i = divmod(root, n)
        gone = after[i]
        symbols[i], follows = merged[rank], after[gone]
        symbols[gone] = -1
        after[i] = follows
        if gone < n - 1:
            put(gone, none)
        if follows < n:
            before[follows] = i
            rank = ranks.get(symbols[i] << 32 | symbols[follows])
            put(i, none if rank is None else rank * n + i)
        else:
            put(i, none)
        if (left := before[i]) >= 0:
            rank = ranks.get(symbols[left] << 32 | symbols[i])
            put(left, none if rank is None else rank * n + left)
    return [s for s in symbols if s >= 0]


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Recent:
    """Ids of the texts met most recently. When the newer half is full, it takes the place of the older one."""

    def __init__(self) -> None:
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def find(self, text: str) -> bytes | None:
        packed = self.new.get(text)
        if packed is None and (packed := self.old.get(text)) is not None:
            self.keep(text, packed)
        return packed

    def keep(self, text: str, packed: bytes) -> None:
        if len(text) <= CACHED_LENGTH:
            if len(self.new) >= CACHED:
                self.old, self.new = self.new, {}
            self.new[text] = packed


class ByteBpe:
    """Encoder and decoder of one vocabulary, given as the text of its tokenizer file."""

    def __init__(self, definition: str) -> None:
        import regex

        spec = json.loads(definition)
        vocab, to_byte = spec["model"]["vocab"], printable_bytes()
        self.start = [0] * 256
        for character, byte in to_byte.items():
            self.start[byte] = vocab[character]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks.setdefault(vocab[a] << 32 | vocab[b], rank)
            self.merged.append(vocab[a + b])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.split_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.chunks, self.pieces = re.compile(CHUNK).findall, regex.compile(PIECE).findall
        # One cache for chunks and pieces: most chunks are one piece, whose ids are the same either way.
        self.known = Recent()

    def _piece(self, piece: str) -> bytes:
        packed = self.known.find(piece)
        if packed is None:
            ids = merge([self.start[b] for b in piece.encode()], self.ranks, self.merged)
            packed = b"".join(i.to_bytes(4, "little") for i in ids)
            self.known.keep(piece, packed)
        return packed

    def _chunk(self, chunk: str) -> bytes:
        packed = self.known.find(chunk)
        if packed is None:
            packed = b"".join(map(self._piece, self.pieces(chunk)))
            self.known.keep(chunk, packed)
        return packed

    def _plain(self, text: str) -> bytes:
        chunks = self.chunks(text)
        packed = list(map(self.known.new.get, chunks))
        if None in packed:
            packed = [self._chunk(c) if p is None else p for c, p in zip(chunks, packed)]
        return b"".join(packed)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; a special token's text is its own id."""
        out, at = [], 0
        for found in self.split_special.finditer(text):
            out += [self._plain(text[at : found.start()]), self.special[found[0]].to_bytes(4, "little")]
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])

    def decode(self, packed: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(packed).cast("I"))).decode("utf-8", "replace")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _encoded(definition, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        bpe = worker_state(("byte_bpe", hash(definition.value)), lambda: ByteBpe(definition.value))
        for batch in batches:
            for at, texts in pieces(batch.column(1)):
                encoded = [bpe.encode(text or "") for text in texts.to_pylist()]
                decoded = list(map(bpe.decode, encoded))
                sizes = np.array([len(packed) // 4 for packed in encoded])
                columns = [pa.array(sizes), *(pa.array([hashlib.sha256(x).hexdigest() for x in of]) for of in (encoded, map(str.encode, decoded)))]
                if with_ids:
                    ends, ids = np.append(0, np.cumsum(sizes)).astype(np.int32), np.frombuffer(b"".join(encoded), np.int32)
                    columns += [pa.ListArray.from_arrays(ends, ids), pa.array(decoded)]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *columns], names=names[: 1 + len(columns)])

    return run


def encode_documents(docs: DataFrame, definition: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) and, ``with_ids``, (ids, decoded): one row per row of ``docs``.

    ``definition`` is the text of a byte-level BPE tokenizer file. ``decoded`` is the text that
    the ids give back. Digests are of the ids as little-endian unsigned 32-bit integers, and of
    the decoded text in UTF-8. A null text is empty and has no ids; other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * with_ids
    return texts.mapInArrow(_encoded(docs.sparkSession.sparkContext.broadcast(definition), with_ids), schema)


def document_tokens(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    return encode_documents(documents(spark, tables), vocabulary_file("byte_bpe_50k.json", folder), with_ids=False)

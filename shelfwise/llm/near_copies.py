"""Groups of documents whose five-word shingles are nearly the same.

1. Each document gets its set of word shingles and a SuperMinHash signature. Documents with
   the same set continue as one.
2. Signature bands bring together documents that may be similar; bands that overlap form
   clusters of candidates.
3. Within a cluster all pairs are compared on their full sets, as one matrix product over the
   shared shingles. A large cluster is cut into blocks, and each pair of blocks is a task of
   its own. A task returns one link per document at most, not all pairs.
4. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, deal_pairs, least_linked
from shelfwise.llm.storage import documents, keep_rows, keyed_rows, row_texts, stored, worker_state
from shelfwise.llm.words import byte_tables, mix, pieces, shingle_sets

# 42 bands of 6 values: two sets that share 80 % of their shingles miss each other in all
# bands once in 350,000 times; sets that share 10 % meet once in 24,000 times.
BANDS, BAND_ROWS = 42, 6
SLOTS = BANDS * BAND_ROWS
# Documents that are compared with each other in one task.
BLOCK = 192
# Shingles that are ranked together, to bound the memory for their permutations.
RANKED = 1 << 15
_U = np.uint64


def superminhash(values: np.ndarray, counts: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of several sets, as an array (sets, slots); empty sets get the largest value.

    ``values`` holds the distinct hashes of all sets, one set after another. Step j gives each
    element one more slot of its own random permutation, with a rank between j and j + 1. A set
    is finished as soon as its largest slot value is below j + 1, as later ranks are higher.
    """
    out = np.full((len(counts), slots), np.iinfo(np.uint32).max, np.uint32)
    owner, held, order = np.repeat(np.arange(len(counts)), counts), values, None
    flat = out.reshape(-1)
    for j in range(slots):
        drawn = mix(held + _U((0x9E3779B97F4A7C15 * (j + 1)) % (1 << 64)))
        pick = j + (((drawn >> _U(32)) * _U(slots - j)) >> _U(32)).astype(np.int64)
        rank = ((j << 24) | (drawn & _U(0xFFFFFF)).astype(np.int64)).astype(np.uint32)
        if j == 0:
            place = pick
        else:
            row = np.arange(len(held))
            place = order[row, pick].astype(np.int64)
            order[row, pick] = order[:, j]
        np.minimum.at(flat, owner * slots + place, rank)
        open_sets = out.max(axis=1) >= (j + 1) << 24
        left = open_sets[owner]
        if not left.any():
            break
        if j == 0:
            held, owner, pick = held[left], owner[left], pick[left]
            order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(held), 1))
            order[np.arange(len(held)), pick] = 0
        elif left.mean() < 0.7:
            held, owner, order = held[left], owner[left], order[left]
    return out


def _band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    parts = signatures.reshape(len(signatures), bands, rows).astype(_U)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1).astype(_U)), (len(signatures), bands)).copy()
    for k in range(rows):
        keys = mix(keys * _U(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the size of its shingle set, a fingerprint of the set and its band keys."""
    import hashlib

    tables = worker_state("word_tables", byte_tables)

    def bands_of(sets: list[np.ndarray]) -> np.ndarray:
        return _band_keys(superminhash(np.concatenate(sets), np.array([len(s) for s in sets])), BANDS, BAND_ROWS)

    for batch in batches:
        ids, column = batch.column(0), batch.column(1)
        for at, texts in pieces(column):
            sets = list(shingle_sets(texts, tables))
            keys, run, held = [], [], 0
            for s in sets:
                if run and held + len(s) > RANKED:
                    keys.append(bands_of(run))
                    run, held = [], 0
                run.append(s)
                held += len(s)
            keys = np.concatenate([*keys, bands_of(run)])
            prints = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(at, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(prints, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.reshape(-1)),
                ],
                names=["doc_id", "n_shingles", "print", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep columns 1 and on of each row, with the text of column 0 replaced by its packed shingle set."""
    tables = worker_state("word_tables", byte_tables)
    for batch in batches:
        for at, texts in pieces(batch.column(0)):
            packed = pa.array([s.tobytes() for s in shingle_sets(texts, tables)], pa.binary())
            rest = [c.slice(at, len(texts)) for c in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([packed, *rest], names=["shingles", *batch.schema.names[1:]])


def shared_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """The number of common elements of each pair of sets."""
    n = len(sets)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1])) if len(values) else np.zeros(0, bool)
    run = np.cumsum(new) - 1
    common = np.bincount(run, minlength=1)[run] > 1 if len(run) else np.zeros(0, bool)
    owner, run = owner[common], run[common]
    column = np.cumsum(np.concatenate(([0], run[1:] != run[:-1]))) if len(run) else run
    total = np.diag([len(s) for s in sets]).astype(np.int64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (at, at + width))
        present = np.zeros((n, width), np.float32)
        present[owner[lo:hi], column[lo:hi] - at] = 1
        total += (present @ present.T).astype(np.int64) * (1 - np.eye(n, dtype=np.int64))
    return total


def _confirm(percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links that connect what is similar among these documents, one per document at most."""
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        sets = [np.frombuffer(s, _U) for s in rows["shingles"]]
        size = np.array([len(s) for s in sets], np.int64)
        common = shared_counts(sets)
        similar = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        label = least_linked(similar)
        moved = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})

    return links


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    Two documents are linked when their shingle sets share at least ``percent`` % of their
    union; ``component_id`` is the smallest id that a document reaches over links, itself
    included, and that document is kept. Words are runs of non-blank characters with A-Z
    lower-cased. A text of fewer than five words counts as one shingle; a null, empty or blank
    text has none and is linked with nothing. Rows that share an id count as one document with
    several texts; a row without an id is its own group unless an equal text has an id.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    described = stored(texts.mapInArrow(_describe, f"doc_id {kind}, n_shingles long, print binary, bands array<long>"), "shingle_prints")
    heads = described.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("head"))
    heads = stored(heads.where("head is not null"), "heads")

    chosen = described.join(heads, (described["doc_id"] == heads["head"]) & (described["print"] == heads["print"]), "left_semi")
    banded = chosen.select("doc_id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    met = stored(met.where("least < most").select("band", "least"), "bands")
    candidates = banded.join(met, "band").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).where("a <> b")
    dealt = deal_pairs(connected_components(candidates), BLOCK).drop("component")

    compared = texts.join(dealt.select(F.col("node").alias("doc_id")).distinct(), "doc_id").select("text", "doc_id")
    compared = compared.mapInArrow(_sets, f"shingles binary, doc_id {kind}")
    together = compared.join(dealt.withColumnRenamed("node", "doc_id"), "doc_id")
    links = together.groupBy("place", "lo", "hi").applyInPandas(_confirm(percent), f"a {kind}, b {kind}")
    groups = stored(connected_components(links), "groups")

    found = heads.join(groups, heads["head"] == groups["node"], "left").select("print", F.coalesce("component", "head").alias("component_id"))
    found = stored(found, "components")
    component = F.coalesce("component_id", "doc_id")
    return described.join(found, "print", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest ``doc_id``, all columns kept."""
    keyed = keyed_rows(docs)
    groups = near_copies(row_texts(keyed), percent).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    return keep_rows(keyed, keyed.select("_row", "document.doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents nearly repeat another, and which one of each group stays."""
    return near_copies(documents(spark, tables))

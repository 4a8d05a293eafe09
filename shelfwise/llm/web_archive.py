"""WARC archives of web pages: writing them, and reading them in parallel at any split.

Writing stores each payload once: of pages with equal payloads one becomes a response record,
the others become revisit records that refer to it.

Reading has to find record boundaries from the middle of a file, where the opening line of a
record may also occur inside a payload. Every task therefore emits all candidates in its
split, each with the offset at which its record would end. Pointer jumping from the start of
each file then keeps those that the chain of records reaches; openings inside payloads are
never reached. Chains are first shortened within each split, so the jumps across a file go from
split to split, and their number depends on how many splits a file has, not on its records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.session import run_folder

OPENING = "WARC/1.0\r\n"
END = "\r\n\r\n"
# Width of the stretches by which record spans and the parts inside them are joined.
STRETCH = 1 << 20


def _digest(payload: bytes) -> str:
    import base64
    import hashlib

    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _records(written: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                payload = payload or b""
                head = [
                    f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
                    f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
                    f"WARC-Date: {written}",
                    f"WARC-Target-URI: {' '.join((url or '').split())}",
                    f"WARC-Payload-Digest: sha1:{_digest(payload)}",
                ]
                if refers_to is not None:
                    head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
                    payload = b""
                head = OPENING + "\r\n".join([*head, f"Content-Length: {len(payload)}"]) + END
                out.append(head.encode() + payload)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    return run


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, written: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as WARC files under ``path``, one record per row.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` holds the payload. A null payload is empty; other columns are ignored.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("sha", F.sha1("payload"))
    same = pages.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(F.count("*").alias("n"), F.max("page_id").alias("holder"))
    same = stored(same.where("n > 1").select("sha", "holder"), "repeated_payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    rows = pages.join(same, "sha", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
    rows.mapInArrow(_records(written), "value binary").select(F.col("value").cast("string")).write.option("lineSep", END).text(path)


def _parsed(part: bytes) -> tuple[dict[str, str], int, int] | None:
    """Header fields, where the payload starts and its length, of what follows an opening; None if that is no header."""
    stop = part.find(END.encode())
    if stop < 0:
        return None
    fields = {}
    for line in part[:stop].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            return None
        fields[name.strip().lower()] = value.strip()
    length = fields.get("content-length", "")
    return (fields, stop + len(END), int(length)) if length.isascii() and length.isdigit() and len(length) < 16 else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each opening its place after the first one of the split, and the length of the record that it would open."""
    at: dict[tuple, int] = {}
    for batch in batches:
        rows = []
        for part, file, split in zip(*(c.to_pylist() for c in batch.columns)):
            place = at.get((file, split), 0)
            at[file, split] = place + len(part) + len(OPENING)
            found = _parsed(part)
            fields, start, length = found or ({}, 0, 0)
            whole = found is not None and start + length <= len(part)
            rows.append((
                file, split, place, len(part), len(OPENING) + start + length + len(END) if found else None, start,
                fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                length, _digest(part[start : start + length]) if whole else None,
            ))
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names=_NAMES)


_FIELDS = "file string, split long, place long, part_bytes long, record_bytes long, payload_start long, record_type string, record_id string, uri string, refers_to string, payload_bytes long, payload_digest string"
_NAMES = [f.split(" ")[0] for f in _FIELDS.split(", ")]


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """What stands between openings, read split by split."""
    text = spark.read.option("lineSep", OPENING).text(path)
    return text.select(F.col("value").cast("binary").alias("part"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))


def _exits(rows: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a split, where the chain that it starts leaves the split or breaks off."""
    rows = rows.sort_values("at", ignore_index=True)
    at, after = rows["at"].to_numpy(), rows["next"].to_numpy()
    found = np.minimum(np.searchsorted(at, after), len(at) - 1)
    jump = np.where(at[found] == after, found, np.arange(len(at)))
    while (jump[jump] != jump).any():
        jump = jump[jump]
    return pd.DataFrame({"file": rows["file"], "at": at, "next": after[jump]})


def _walked(rows: pd.DataFrame) -> pd.DataFrame:
    """The candidates of a split that its chain passes, from where the chain enters."""
    after = dict(zip(rows["at"].tolist(), rows["next"].tolist()))
    passed = []
    for at in rows.loc[rows["entered"], "at"].tolist():
        while at in after:
            passed.append(at)
            at = after.pop(at)
    return pd.DataFrame({"file": rows["file"].iloc[0], "at": np.array(passed, np.int64)})


def _reached(candidates: DataFrame) -> DataFrame:
    """(file, at) of all records on the chain from offset 0 of each file, given each candidate's (file, split, at, next)."""
    pointers = stored(candidates.groupBy("file", "split").applyInPandas(_exits, "file string, at long, next long"), "jumps")
    entries = pointers.where("at = 0").select("file", "at")
    while True:
        # Each pass doubles the number of splits over which the chain is known, and the jumps.
        ahead = entries.join(pointers, ["file", "at"]).select("file", F.col("next").alias("at"))
        entries = stored(entries.union(ahead).distinct(), "entries")
        further = pointers.select("file", F.col("at").alias("next"), F.col("next").alias("_further"))
        pointers = stored(pointers.join(further, ["file", "next"]).select("file", "at", F.col("_further").alias("next")), "jumps")
        if pointers.isEmpty():
            break
    entered = candidates.join(entries.withColumn("entered", F.lit(True)), ["file", "at"], "left").fillna(False, "entered")
    return entered.groupBy("file", "split").applyInPandas(_walked, "file string, at long")


def _joined(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        digests = []
        for start, length, parts in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
            digests.append(_digest(OPENING.encode().join(p["part"] for p in parts)[start : start + length]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(digests, pa.string())], names=["file", "at", "payload_digest"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``: record_type, record_id, uri, refers_to, payload_bytes, payload_digest.

    ``payload_digest`` (SHA-1, base32) is computed from the payload that was read.
    """
    found = stored(_parts(spark, path).mapInArrow(_candidates, _FIELDS), "record_candidates")
    # What a split holds starts where the earlier splits of its file end; there is one row per split.
    splits = found.groupBy("file", "split").agg(F.sum(F.col("part_bytes") + len(OPENING)).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("base", F.coalesce(F.sum("bytes").over(earlier), F.lit(0))).drop("bytes")
    # Before the first opening of a file stands an empty part, so each part's own opening precedes it.
    found = found.join(stored(splits, "splits"), ["file", "split"]).withColumn("at", F.col("base") + F.col("place") - len(OPENING))
    found = found.where("at >= 0").drop("base", "place")
    candidates = found.where("record_bytes is not null").select("file", "split", "at", (F.col("at") + F.col("record_bytes")).alias("next"))
    records = stored(found.drop("split").join(_reached(candidates), ["file", "at"]), "records")

    broken = records.where("payload_digest is null").select("file", F.col("at").alias("start"), "payload_start", "payload_bytes", "record_bytes")
    if not broken.isEmpty():
        records = _with_joined_payloads(spark, path, records, broken, splits)
    return records.select("record_type", "record_id", "uri", "refers_to", "payload_bytes", "payload_digest")


def _with_joined_payloads(spark: SparkSession, path: str, records: DataFrame, broken: DataFrame, splits: DataFrame) -> DataFrame:
    """Digests for records whose payloads hold an opening, and so came in several parts."""
    placed = _parts(spark, path).mapInArrow(_placed, "file string, split long, place long, part binary").join(splits, ["file", "split"])
    placed = placed.select("file", "part", (F.col("base") + F.col("place") - len(OPENING)).alias("at")).withColumn("stretch", F.floor(F.col("at") / STRETCH))
    spans = broken.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("start") / STRETCH), F.floor((F.col("start") + F.col("record_bytes")) / STRETCH))))
    inside = placed.join(spans, ["file", "stretch"]).where("at >= start and at < start + record_bytes")
    parts = inside.groupBy("file", "start", "payload_start", "payload_bytes").agg(F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts"))
    joined = parts.mapInArrow(_joined, "file string, at long, payload_digest string").withColumnRenamed("payload_digest", "_joined")
    return records.join(joined, ["file", "at"], "left").withColumn("payload_digest", F.coalesce("payload_digest", "_joined"))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at: dict[tuple, int] = {}
    for batch in batches:
        places = []
        for size, file, split in zip(pa.compute.binary_length(batch.column(0)).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            places.append(at.get((file, split), 0))
            at[file, split] = places[-1] + size + len(OPENING)
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(places, pa.int64()), batch.column(0)], names=["file", "split", "place", "part"])


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` under ``path`` and return, from the archives, one row per page.

    (page_id, payload_bytes, payload_digest, record_type, refers_to); size and digest are those
    of the full payload, for revisit records taken from the record that they refer to.
    """
    write_archive(pages, path)
    records = read_archive(pages.sparkSession, path)
    records = records.select(
        F.expr(f"try_cast({_page('record_id')} as bigint)").alias("page_id"), "record_type",
        F.expr(f"try_cast({_page('refers_to')} as bigint)").alias("refers_to"), "payload_bytes", "payload_digest",
    )
    held = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.struct("payload_bytes", "payload_digest").alias("held"))
    held = records.where("refers_to is not null").select("refers_to").distinct().join(held, "refers_to").groupBy("refers_to").agg(F.max("held").alias("held"))
    return records.join(stored(held, "held_payloads"), "refers_to", "left").select(
        "page_id", F.coalesce("held.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("held.payload_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to",
    )


def _page(column: str) -> str:
    return f"regexp_extract({column}, '<urn:page:(-?[0-9]*)>', 1)"


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all web pages and report each record as read back."""
    return archive_pages(spark.read.parquet(f"{tables.rstrip('/')}/pages.parquet"), run_folder(spark, "web_archive"))

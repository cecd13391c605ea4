"""Token ids in compact files: canonical Huffman codes of limited length.

Code lengths come from the ids' counts over all documents. Each document is a
block of its own, coded from a byte boundary, with the bit offset of every
512th id beside it, so that a table-driven reader decodes many places at once.
The files are Parquet: a folder ``code_lengths`` with the length of each id's
code, from which the codes follow, and a folder ``documents`` in ascending
order of ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.encoding import forget_encoders, word_encoder
from flightmart.llm.tables import keep

#: Bits of the longest code. A vocabulary may hold 2 to this power ids.
MAX_BITS = 18
CHECKPOINT_EVERY = 512
#: Documents decoded together, and ids at most unless one document has more.
BATCH, BATCH_IDS = 1024, 1 << 20
#: Ids in a shard of a file set, on average, once there are more shards than shuffle partitions.
SHARD_IDS = 1 << 27


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code (0 where the count is 0), the fewest in total with none over ``max_bits``.

    Package-merge: at each level the sorted counts are merged with pairs from
    the level before. How many plain counts a level contributes says how many
    of the rarest ids get a bit more.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    plain = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        merged = np.concatenate((plain, packages))
        at = np.argsort(merged, kind="stable")
        levels.append(at < len(plain))
        merged = merged[at][:len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    take = 2 * len(plain) - 2
    for is_plain in reversed(levels):
        n = int(is_plain[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Codes:
    """Canonical codes for given lengths: shorter ones first, then by id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.width = max(int(lengths.max(initial=0)), 1)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.int64(1) << self.width - lengths[order]
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> self.width - lengths[order]
        self.table = np.zeros(1 << self.width, np.int64)
        self.table[:int(spans.sum())] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the bit offset of every :data:`CHECKPOINT_EVERY`-th id."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        starts = ends - size
        total = int(ends[-1]) if len(ids) else 0
        # Each code lies in two neighbouring 32-bit words at most; no bit is set twice, so sums are unions.
        word, shift = starts >> 5, (64 - size - (starts & 31)).astype(np.uint64)
        window = self.codes[ids] << shift
        n = total // 32 + 2
        words = np.bincount(word, (window >> np.uint64(32)).astype(float), n) + np.bincount(
            word + 1, (window & np.uint64(0xFFFFFFFF)).astype(float), n)
        return words.astype(">u4").tobytes()[:-(-total // 8)], starts[::CHECKPOINT_EVERY]

    def decode(self, blocks: list[bytes], checkpoints: list[np.ndarray], sizes: np.ndarray) -> list[np.ndarray]:
        """The ids of each block; all stretches between checkpoints advance together, one id a step."""
        data = np.frombuffer(b"".join(blocks) + b"\0" * 4, np.uint8).astype(np.uint32)
        windows = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        firsts = np.cumsum([0, *map(len, blocks)])[:-1] * 8
        at = np.concatenate([first + c for first, c in zip(firsts, checkpoints)] or [np.zeros(0, np.int64)])
        ends = np.cumsum(sizes)
        place = np.concatenate([np.arange(end - n, end, CHECKPOINT_EVERY) for n, end in zip(sizes, ends)] or [np.zeros(0, np.int64)])
        until = np.concatenate([np.minimum(np.arange(0, n, CHECKPOINT_EVERY) + CHECKPOINT_EVERY, n) - np.arange(0, n, CHECKPOINT_EVERY)
                                for n in sizes] or [np.zeros(0, np.int64)])
        longest = np.argsort(-until, kind="stable")
        at, place, until = at[longest].astype(np.int64), place[longest], until[longest]
        running = len(until) - np.cumsum(np.bincount(until, minlength=CHECKPOINT_EVERY + 1))
        out = np.zeros(int(sizes.sum()), "<u4")
        for step in range(int(until.max(initial=0))):
            n = running[step]
            bits = at[:n]
            found = self.table[windows[bits >> 3] >> (32 - self.width - (bits & 7)).astype(np.uint32) & np.uint32((1 << self.width) - 1)]
            out[place[:n] + step] = found
            at[:n] += self.lengths[found]
        return np.split(out, ends[:-1]) if len(sizes) else []


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int, spaces_join: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every whole text, closed by ``end_id``; null is empty."""
    shipped, end = docs.sparkSession.sparkContext.broadcast(tokenizer_json), end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped.value, spaces_join)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array([encoder.ids(t.as_py()) + end for t in part["text"]], pa.binary())],
                    ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def _parts(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most :data:`BATCH` rows and about :data:`BATCH_IDS` ids, given each row's number of ids."""
    ends, at = np.cumsum(sizes), 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        until = max(int(np.searchsorted(ends, before + BATCH_IDS, "right")), at + 1)
        yield batch.slice(at, min(until - at, BATCH))
        at += min(until - at, BATCH)


def _sizes(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch["ids"]).to_numpy(zero_copy_only=False) // 4


def write_tokens(tokens: DataFrame, folder: str) -> None:
    """Write the rows of ``tokens`` (``doc_id``, ``ids``, stored: read several times) to the new ``folder``.

    Shards hold ranges of ``doc_id`` that are cut before the ids are coded, so
    each document is coded once. Rows without a ``doc_id`` come first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in _parts(batch, _sizes(batch)):
                ids = np.frombuffer(b"".join(part["ids"].to_pylist()), "<u4")
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    counted = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    spark = tokens.sparkSession
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, bits int").coalesce(1).write.parquet(f"{folder}/code_lengths")
    shards = max(int(counts.sum()) // SHARD_IDS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = np.array(tokens.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else [])
    shipped = spark.sparkContext.broadcast((lengths, cuts))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        lengths, cuts = shipped.value
        codes = Codes(lengths)
        for batch in batches:
            for part in _parts(batch, _sizes(batch)):
                ids = [np.frombuffer(x.as_py(), "<u4") for x in part["ids"]]
                found = [codes.encode(x) for x in ids]
                shard = np.searchsorted(cuts, part["doc_id"].fill_null(-2**63).to_numpy(), "right")
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(shard, pa.int32()), pa.array([len(x) for x in ids], pa.int64()), pa.array([x for x, _ in found], pa.binary()),
                    pa.array([x for _, x in found], pa.list_(pa.int64()))], ["doc_id", "shard", "n_tokens", "codes", "checkpoints"])

    (tokens.select("doc_id", "ids").mapInArrow(encode, "doc_id long, shard int, n_tokens long, codes binary, checkpoints array<long>")
     .repartition(shards, "shard").sortWithinPartitions("shard", "doc_id").write.parquet(f"{folder}/documents"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``shard``, ``n_tokens`` and the decoded ``ids`` of every document; shards follow each other in ``doc_id`` order."""
    table = spark.read.parquet(f"{folder}/code_lengths").toPandas()
    lengths = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.int64)
    lengths[table["id"]] = table["bits"]
    shipped = spark.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(shipped.value)
        for batch in batches:
            for part in _parts(batch, batch["n_tokens"].to_numpy()):
                found = codes.decode(part["codes"].to_pylist(), [np.array(x, np.int64) for x in part["checkpoints"].to_pylist()],
                                     part["n_tokens"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["shard"], part["n_tokens"], pa.array([x.tobytes() for x in found], pa.binary())],
                    ["doc_id", "shard", "n_tokens", "ids"])

    return (spark.read.parquet(f"{folder}/documents").select("doc_id", "shard", "n_tokens", "codes", "checkpoints")
            .mapInArrow(decode, "doc_id long, shard int, n_tokens long, ids binary"))


def add_starts(rows: DataFrame) -> DataFrame:
    """Replace ``shard`` by ``start``, the number of ids of all documents before.

    Sums run within each shard; only the shards' totals are summed in one place.
    """
    inside = Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(across), F.lit(0)).alias("before")))
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(F.broadcast(totals), "shard")
            .withColumn("start", F.col("before") + F.col("inside")).drop("shard", "before", "inside"))


def store_documents(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode all texts, write them to ``folder`` and return them as read back."""
    write_tokens(keep(encode_documents(docs, tokenizer_json, end_id), "token-ids"), folder)
    return read_tokens(docs.sparkSession, folder)

"""Store token ids compactly: canonical, length-limited Huffman codes over a whole corpus.

The files are a Parquet table ``blocks`` in ascending document order and a table
``codes`` with one code length for each id in use.  Each document is a block that
decodes on its own; a checkpoint (a bit offset) every few hundred ids lets a
reader decode many stretches at once with a lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.packing import tokenizer_text
from tablesync.llm.token_ids import ENCODED_BYTES, as_binary, encoder
from tablesync.llm.words import slices, spread
from tablesync.session import materialize, new_table_path

#: Longest code in bits; the decoding table has two to this power entries.
LONGEST_CODE = 18
#: Ids between two checkpoints.
CHECKPOINT = 256
END_ID = 1


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for symbols with these counts (package-merge)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols need codes of over {longest} bits")
    if n < 2:
        return np.ones(n, dtype=np.uint8)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < n)
        pairs = merged[rank][: len(merged) // 2 * 2]
        packages = pairs[0::2] + pairs[1::2]
    lengths, chosen = np.zeros(n, dtype=np.uint8), 2 * n - 2
    for is_leaf in reversed(levels):
        picked = int(is_leaf[:chosen].sum())
        lengths[:picked] += 1
        chosen = 2 * (chosen - picked)
    out = np.empty(n, dtype=np.uint8)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes: shorter first, then by id, so the lengths alone define them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.bits = int(lengths.max(initial=1))
        width = np.int64(1) << (self.bits - lengths)
        start = np.cumsum(width) - width
        top = int(ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(top, dtype=np.uint64), np.zeros(top, dtype=np.int64)
        self.code[ids], self.length[ids] = start >> (self.bits - lengths), lengths
        self.symbol, self.step = np.zeros(1 << self.bits, dtype=np.uint32), np.ones(1 << self.bits, dtype=np.int64)
        filled = int(width.sum())
        self.symbol[:filled], self.step[:filled] = np.repeat(ids, width), np.repeat(lengths, width)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode consecutive documents of ``counts`` ids, each from a byte border on.

        Returns the bytes, each document's first byte (n + 1), and the checkpoints' bit
        offsets in their documents with the number of them for each document.
        """
        bits = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(bits)])
        first = np.concatenate([[0], np.cumsum(counts)])
        size = (ends[first[1:]] - ends[first[:-1]] + 7) // 8
        byte = np.concatenate([[0], np.cumsum(size)])
        doc, place = spread(counts)
        inner = ends[:-1] - ends[first[:-1]][doc]
        at = byte[doc] * 8 + inner
        out = np.zeros(int(byte[-1]) // 4 + 3, dtype=np.uint64)
        if len(ids):
            value = self.code[ids] << (64 - bits - (at & 31)).astype(np.uint64)
            word = at >> 5
            new = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            out[word[new]] += np.add.reduceat(value >> np.uint64(32), new)
            out[word[new] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), new)
        marked = place % CHECKPOINT == 0
        return out.astype(">u4").view(np.uint8), byte, inner[marked], -(-counts // CHECKPOINT)

    def decode(self, data: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Decode stretches of ``counts`` ids from the given bit offsets, side by side.

        ``data`` needs 8 bytes of padding.
        """
        words = np.ndarray((len(data) - 7,), dtype=">u8", buffer=np.ascontiguousarray(data), strides=(1,))
        order = np.argsort(-counts, kind="stable")
        at, left = at[order].copy(), counts[order]
        target = (np.cumsum(counts) - counts)[order]
        out = np.zeros(int(counts.sum()), dtype="<u4")
        shift = np.uint64(64 - self.bits)
        for k in range(int(left[0]) if len(left) else 0):
            live = np.searchsorted(-left, -k, side="left")
            here = at[:live]
            window = words[here >> 3].astype(np.uint64) << (here & 7).astype(np.uint64)
            entry = (window >> shift).astype(np.int64)
            out[target[:live] + k] = self.symbol[entry]
            here += self.step[entry]
        return out


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit) of every text, ``end_id`` last; null is empty."""

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer) as known:
            for batch in batches:
                for part in slices(batch, "text", ENCODED_BYTES):
                    raw = as_binary(*known.encode(part.column("text"), end_id))
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), raw], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ids, "doc_id long, ids binary")


def _ids(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    column = part.column("ids")
    counts = np.asarray(pc.binary_length(column), dtype=np.int64) // 4
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").astype(np.int64), counts


def count_ids(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each id occurs in the corpus; at most one row per vocabulary entry reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                more = np.bincount(_ids(part)[0], minlength=len(total))
                more[: len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = rows.orderBy("id").toPandas()
    return table["id"].to_numpy(np.int64), table["n"].to_numpy(np.int64)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every document and write the corpus under ``path`` in ascending ``doc_id`` order.

    Rows with a null ``doc_id`` come first; repeated ids stay next to each other.  An
    empty table gives files without blocks.
    """
    spark = docs.sparkSession
    encoded = materialize(encode_documents(docs, tokenizer, end_id), "token-ids")
    ids, counts = count_ids(encoded)
    lengths = code_lengths(counts)
    spark.createDataFrame(
        pa.table({"id": pa.array(ids, pa.int64()), "bits": pa.array(lengths, pa.int32())})
    ).coalesce(1).write.parquet(f"{path}/codes")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / files for k in range(1, files)]
    borders = np.array(encoded.approxQuantile("doc_id", shares, 0.1 / files) if shares else [])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(ids, lengths)
        for batch in batches:
            for part in slices(batch, "ids"):
                tokens, n = _ids(part)
                data, byte, checkpoints, marks = book.encode(tokens, n)
                marks = np.concatenate([[0], np.cumsum(marks)])
                raw, points = data.tobytes(), checkpoints.astype("<i8").tobytes()
                keys = np.asarray(pc.fill_null(part.column("doc_id"), np.iinfo(np.int64).min))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.searchsorted(borders, keys, side="right"), pa.int32()),
                        pa.array(n),
                        pa.array([points[8 * a : 8 * b] for a, b in zip(marks, marks[1:], strict=False)], pa.binary()),
                        pa.array([raw[a:b] for a, b in zip(byte, byte[1:], strict=False)], pa.binary()),
                    ],
                    names=["doc_id", "file", "n_tokens", "checkpoints", "payload"],
                )

    coded = encoded.mapInArrow(blocks, "doc_id long, file int, n_tokens long, checkpoints binary, payload binary")
    coded.repartitionById(files, "file").sortWithinPartitions("doc_id").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: doc_id, file, n_tokens, ids (little-endian unsigned 32-bit)."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    ids, lengths = codes["id"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(ids, lengths)
        for batch in batches:
            for part in slices(batch, "payload"):
                n = np.asarray(part.column("n_tokens"))
                size = np.asarray(pc.binary_length(part.column("payload")), dtype=np.int64)
                data = np.frombuffer(b"".join(part.column("payload").to_pylist()) + bytes(8), dtype=np.uint8)
                doc, place = spread(-(-n // CHECKPOINT))
                points = np.frombuffer(b"".join(part.column("checkpoints").to_pylist()), dtype="<i8")
                at = (np.cumsum(size) - size)[doc] * 8 + points
                out = as_binary(book.decode(data, at, np.minimum(n[doc] - place * CHECKPOINT, CHECKPOINT)), n)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "file", "n_tokens")), out],
                    names=["doc_id", "file", "n_tokens", "ids"],
                )

    return spark.read.parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, file int, n_tokens long, ids binary")


def with_start(tokens: DataFrame) -> DataFrame:
    """Add ``start``: how many ids all earlier documents of the corpus have."""
    per_file = tokens.groupBy("file").agg(F.sum("n_tokens").alias("_n"))
    files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file", F.coalesce(F.sum("_n").over(files), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        tokens.withColumn("_upto", F.sum("n_tokens").over(inside))
        .join(F.broadcast(offsets), "file")  # one row for each file
        .withColumn("start", F.col("_before") + F.col("_upto") - F.col("n_tokens"))
        .drop("_before", "_upto")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and state where each document lies."""
    path = new_table_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_text("word_bpe_49k.json"))
    read = read_token_files(spark, path).select("doc_id", "file", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_start(materialize(read, "token-index")).select("doc_id", "start", "n_tokens", "ids_crc32")

"""Token ids of a corpus as binary files that open at any document.

A file follows the seekable zstandard format, so any zstandard tool unpacks it to the
plain ids, little-endian and 32 bits each.  It holds, in this order:

1. a skippable frame with the file's number and its compressed document ids,
2. one independent frame per document with the ids of its text and an end id,
3. the seek table: sizes and checksum (low half of XXH64) of every frame.

A reader takes the table from the end of a file and unpacks only the documents it is
asked for, checking each.  Documents lie in ascending order of doc_id, within files and
from file to file.

Texts are tokenized where they lie; only compressed frames are moved into order.  Files
are written by Spark's own writer, so a file of a lost executor never shows up and any
store that Spark writes to will do: one row is one file, and the last four bytes, the same
in every file, are the writer's line separator.

Nulls and odd rows: a null or empty text is a document with only the end id; documents
without doc_id come first; repeated rows are written once per row; an empty table gives
files without documents.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.packing import BLOCK_BYTES, word_tokenizer
from reelrank.llm.textblocks import TextBlock, map_text, ship_package
from reelrank.session import fresh_location
from reelrank.sources.sinks import store_table

END_ID = 2
FILE_BYTES = 32 << 20
LEVEL = 1
# Numbers of the seekable zstandard format, little-endian.
HEAD_MAGIC, TABLE_MAGIC, LAST_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
NO_ID = -1 << 63

_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """One compressed frame of token ids per document, with its size and checksum."""
    def frames(rows: pa.RecordBatch, block: TextBlock) -> pa.RecordBatch:
        ids, bounds = word_tokenizer(tokenizer_path, end_id).encode(block)
        data = memoryview(ids.astype("<u4", copy=False)).cast("B")
        packer = zstandard.ZstdCompressor(level=LEVEL)
        texts = [data[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(4 * np.diff(bounds)),
             pa.array([xxhash.xxh64_intdigest(t) & 0xFFFFFFFF for t in texts], pa.int64()),
             pa.array([packer.compress(t) for t in texts], pa.binary())],
            ["doc_id", "size", "check", "frame"])

    return map_text(docs.select(F.col("doc_id").cast("long"), "text"), frames,
                    "doc_id long, size long, check long, frame binary", max_bytes=BLOCK_BYTES)


def file_content(number: int, doc_ids: np.ndarray, entries: np.ndarray, frames: list[bytes]) -> bytes:
    """A whole file but for its last four bytes, which the writer adds."""
    names = struct.pack("<q", number) + zstandard.ZstdCompressor(level=LEVEL).compress(
        doc_ids.astype("<i8").tobytes())
    head = np.array([(len(names) + 8, 0, 0)], _ENTRY)
    table = np.concatenate([head, entries])
    return b"".join([struct.pack("<II", HEAD_MAGIC, len(names)), names, *frames,
                     struct.pack("<II", TABLE_MAGIC, table.nbytes + 9), table.tobytes(),
                     struct.pack("<IB", len(table), WITH_CHECKSUMS)])


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID,
                      path: str | None = None, file_bytes: int = FILE_BYTES) -> str:
    """Write the token ids of all documents; returns the folder of the files."""
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, total, current, waiting = TaskContext.get().partitionId(), 0, 0, []

        def whole_file() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting)
            frames = rows.column("frame").to_pylist()
            entries = np.zeros(len(frames), _ENTRY)
            entries["packed"] = [len(f) for f in frames]
            entries["size"], entries["check"] = rows.column("size"), rows.column("check")
            doc_ids = rows.column("doc_id").fill_null(NO_ID).to_numpy()
            content = file_content((task << 32) + current, doc_ids, entries, frames)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            ends = total + np.cumsum(pc.binary_length(batch.column("frame")), dtype=np.int64)
            number = np.append(total, ends[:-1]) // file_bytes
            total = int(ends[-1]) if len(ends) else total
            cuts = np.flatnonzero(np.diff(number, prepend=current))
            for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
                if hi > lo:
                    if number[lo] != current and waiting:
                        yield whole_file()
                        waiting = []
                    current = int(number[lo])
                    waiting.append(batch.slice(lo, hi - lo))
        if waiting:
            yield whole_file()

    target = path or fresh_location(docs.sparkSession, "token_files")
    encoded = store_table(encode_documents(docs, tokenizer_path, end_id), "encoded_documents")
    ordered = encoded.repartitionByRange("doc_id", "check").sortWithinPartitions("doc_id", "check")
    (ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", struct.pack("<I", LAST_MAGIC).decode("latin-1")).text(target))
    return target


class TokenFile:
    """Random access to the documents of one file's bytes."""

    def __init__(self, content: memoryview):
        frames, flags, last = struct.unpack("<IBI", content[-9:])
        if last != LAST_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        table = np.frombuffer(content[-9 - frames * _ENTRY.itemsize:-9], _ENTRY)
        ends = np.cumsum(table["packed"], dtype=np.int64)
        self.content, self.entries, self.at = content, table[1:], ends[:-1]
        self.number, = struct.unpack("<q", content[8:16])
        self.doc_ids = np.frombuffer(zstandard.decompress(content[16:ends[0]]), "<i8")
        self.starts = np.cumsum(self.entries["size"], dtype=np.int64) // 4 - self.entries["size"] // 4
        self.unpacker = zstandard.ZstdDecompressor()

    def document(self, k: int) -> bytes:
        """Unpack and check the ids of the file's k-th document."""
        entry, at = self.entries[k], int(self.at[k])
        ids = self.unpacker.decompress(self.content[at:at + int(entry["packed"])])
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["check"]:
            raise ValueError(f"document {self.doc_ids[k]} is damaged")
        return ids


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None,
                     keep_ids: bool = True) -> DataFrame:
    """Documents of the files: file number, doc_id, start in the file, n_tokens, ids_crc32.

    ``doc_ids`` limits the reading to a few documents; the others are not unpacked.
    ``keep_ids`` adds the ids themselves.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(memoryview(content.as_buffer()))
                chosen = (np.arange(len(file.doc_ids)) if doc_ids is None
                          else np.flatnonzero(np.isin(file.doc_ids, doc_ids)))
                for part in np.array_split(chosen, len(chosen) // 2000 + 1):
                    texts = [file.document(k) for k in part.tolist()]
                    own = file.doc_ids[part]
                    columns = {
                        "file": pa.array(np.full(len(part), file.number)),
                        "doc_id": pa.array(own, mask=own == NO_ID),
                        "start": pa.array(file.starts[part]),
                        "n_tokens": pa.array(file.entries["size"][part].astype(np.int64) // 4),
                        "ids_crc32": pa.array([zlib.crc32(t) for t in texts], pa.int64())}
                    if keep_ids:
                        columns["ids"] = pa.array([np.frombuffer(t, "<i4") for t in texts],
                                                  pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_pydict(columns)

    schema = "file long, doc_id long, start long, n_tokens long, ids_crc32 long"
    files = (spark.read.format("binaryFile").load(path).where("length > 0").select("content"))
    ship_package(files)
    return files.mapInArrow(documents, schema + (", ids array<int>" if keep_ids else ""))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Place of every document in the whole token stream, read back from the files.

    The running total over files sees one row per file.
    """
    found = store_table(read_token_files(spark, path, keep_ids=False), "token_index")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = found.groupBy("file").agg(F.sum("n_tokens").alias("__n")).select(
        "file", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    return found.join(before, "file").select(
        "doc_id", (F.col("start") + F.col("__before")).alias("start"), "n_tokens", "ids_crc32")

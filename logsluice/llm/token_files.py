"""Token ids in length-delimited binary files with an offset index.

A file is a row of records. Each record is framed like this, all numbers little
endian:

    8 bytes  length of the payload
    4 bytes  masked CRC-32 of these 8 bytes
    n bytes  payload: document id (8), bytes per token id (1), token ids;
             128 more in the ninth byte mark a document without an id
    4 bytes  masked CRC-32 of the payload

Checksums are masked because the payload may itself hold checksums. The index is
a table of its own with the place of every record, so a reader can fetch records
in any order, or split one file among many tasks.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.llm.words import library_encoder

INDEX = "doc_id long, file string, position long, size long, first_token long, n_tokens long"
HEAD = struct.Struct("<QI")
NAME = struct.Struct("<qB")
NO_ID = 128


def masked_crc(data: bytes) -> int:
    """CRC-32 turned by 15 bits plus a constant, as record formats commonly mask it."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record; ids below 65,536 take two bytes each."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    name = NAME.pack(0, width | NO_ID) if doc_id is None else NAME.pack(doc_id, width)
    payload = name + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a record whose lengths and checksums agree."""
    length, crc = HEAD.unpack_from(record)
    payload = record[HEAD.size : -4]
    if crc != masked_crc(record[:8]) or length != len(payload):
        raise ValueError("damaged record length")
    if struct.unpack("<I", record[-4:])[0] != masked_crc(payload):
        raise ValueError("damaged record")
    doc_id, width = NAME.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width & ~NO_ID}", offset=NAME.size).astype("<u4")
    return None if width & NO_ID else doc_id, ids


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode documents into record files under ``folder`` and return their index.

    Files hold consecutive ranges of ids, each in ascending order. A task writes
    under a name of its own, and only the files of tasks that succeeded are in the
    index, so a repeated task does no harm. The index is stored as Parquet in
    ``folder``/index. ``end_id`` follows every document; a null text has no other
    token. Rows that repeat an id become records of their own. Documents without an id
    come last, marked as such, and their id is null in the index.
    """

    def write(batches):
        table = library_encoder(tokenizer)
        system, root = _folder(folder)
        system.create_dir(f"{root}/records", recursive=True)
        name = f"records/{uuid.uuid4().hex}.bin"
        position = token = 0
        first = next(batches, None)
        if first is None:
            return
        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in (b for part in ([first], batches) for b in part):
                rows = []
                for doc_id, ids in zip(batch.column(0).to_pylist(), table.encode(batch.column(1).to_pylist())):
                    record = frame(doc_id, np.append(ids, end_id))
                    out.write(record)
                    rows.append((doc_id, name, position, len(record), token, len(ids) + 1))
                    position += len(record)
                    token += len(ids) + 1
                if rows:
                    kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4]
                    names = ["doc_id", "file", "position", "size", "first_token", "n_tokens"]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    by_id = F.col("doc_id").asc_nulls_last()
    # Rows without an id are spread by their text, or one task would take them all.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    ordered = read.repartitionByRange(by_id, spread).sortWithinPartitions(by_id)
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """Read the records of an index, in the order of its rows.

    Returns (doc_id, file, first_token, n_tokens, ids_crc32, ids); the checksum is that
    of the ids as unsigned 32-bit numbers. Without ``with_ids``, ids are null. Every
    stored checksum is verified. The index may be filtered, split or shuffled first.
    """

    def read(batches):
        system, root = _folder(folder)
        name, source = None, None
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                names, crcs, lists = [], [], []
                for file, position, size in zip(*(part.column(c).to_pylist() for c in ("file", "position", "size"))):
                    if file != name:
                        name, source = file, system.open_input_file(f"{root}/{file}")
                    source.seek(position)
                    doc_id, ids = unframe(source.read(size))
                    names.append((doc_id, len(ids)))
                    crcs.append(zlib.crc32(ids))
                    lists.append(ids.astype(np.int32) if with_ids else None)
                columns = [
                    pa.array([doc_id for doc_id, _ in names], pa.int64()),
                    part.column("file"),
                    part.column("first_token"),
                    pa.array([n for _, n in names], pa.int64()),
                    pa.array(crcs, pa.int64()),
                    pa.array(lists, pa.list_(pa.int32())),
                ]
                yield pa.record_batch(columns, ["doc_id", "file", "first_token", "n_tokens", "ids_crc32", "ids"])

    return index.select("file", "position", "size", "first_token").mapInArrow(
        read, "doc_id long, file string, first_token long, n_tokens long, ids_crc32 long, ids array<int>"
    )


def token_file_digests(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the token files of ``docs``, read them back and describe each document in them.

    Returns (doc_id, start, n_tokens, ids_crc32); ``start`` counts the tokens of all
    documents before it.
    """
    folder = f"{new_run_dir(docs.sparkSession, 'llm')}/tokens"
    index = write_token_files(docs, tokenizer, folder, end_id)
    files = index.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n"))
    # One row per file: a running total over all files gives each its first token.
    earlier = Window.orderBy(F.col("first_id").asc_nulls_last(), "file").rowsBetween(Window.unboundedPreceding, -1)
    begins = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))

    read = read_token_files(index, folder, with_ids=False)
    return read.join(begins, "file").select(
        "doc_id", (F.col("begin") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32"
    )

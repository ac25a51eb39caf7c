"""Token-id files: encode a corpus with a public tokenizer and store the ids compactly.

A folder of id files holds ``ids/part-*.txt``, one after the other in ascending order
of document keys, and ``frequencies``, the table that all blocks share. A file is a
row of blocks. A block begins with the sizes of its three parts (little-endian
unsigned 32-bit integers) and holds the keys of its documents, their numbers of ids,
the ids as written by ``tallyloom.llm.ans``, and a line feed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.ans import IdCoder, scaled
from tallyloom.llm.batches import joined_bytes, text_slices
from tallyloom.llm.chunks import ChunkEncoder
from tallyloom.llm.tables import written
from tallyloom.llm.words import WordEncoder, encoded, is_word_tokenizer

END_ID = 1
#: Ids after which a block ends, and ids in one file, both up to the end of a document.
BLOCK_IDS = 1 << 19
FILE_IDS = 1 << 23
_NO_KEY = -(2**63)


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], int]:
    """Encodes a column of texts: all ids, and the number of ids of each text. Also the size of the vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks keep the cores busy
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    if is_word_tokenizer(tokenizer):
        return WordEncoder(tokenizer).encode, tokenizer.get_vocab_size()
    chunks = ChunkEncoder(lambda new: encoded(tokenizer, new))
    return lambda column: chunks.encode([x or "" for x in column.to_pylist()]), tokenizer.get_vocab_size()


def id_type(tokenizer_path: str) -> str:
    """The smallest integers that hold every id of the vocabulary."""
    return "<u2" if _encoder(tokenizer_path)[1] <= 1 << 16 else "<u4"


def tokenise(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the ids of each whole text and the end id, as ``id_type`` integers in bytes."""
    kind = id_type(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, _ = _encoder(tokenizer_path)
        for batch in text_slices(batches, "text"):
            ids, counts = encode_texts(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), END_ID).astype(kind)
            offsets = np.concatenate([[0], np.cumsum(counts + 1)]) * ids.itemsize
            values = pa.Array.from_buffers(
                pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays([batch.column("key"), values.cast(pa.binary())], names=["key", "ids"])

    rows = docs.select(docs[key].cast("bigint").alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(encode, "key bigint, ids binary")


def _id_counts(ids: DataFrame, kind: str, size: int) -> np.ndarray:
    """How often each id of the vocabulary occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            data, _ = joined_bytes(batch.column("ids"))
            counts += np.bincount(np.frombuffer(data.tobytes(), kind), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in ids.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n  # one row for each id of the vocabulary at most
    return counts


def write_id_files(docs: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> None:
    """Tokenise every whole text and write the ids below ``path``, in ascending key order.

    A null text counts as empty and has the end id alone. Null keys come first; rows
    with one key stand side by side. Integer keys only.
    """
    spark = docs.sparkSession
    ids = written(tokenise(docs, tokenizer_path, key, text), "token-ids")
    kind = id_type(tokenizer_path)
    counts = _id_counts(ids, kind, _encoder(tokenizer_path)[1])
    frequencies = scaled(counts)
    table = enumerate(frequencies.tolist())
    spark.createDataFrame(table, "id int, frequency bigint").coalesce(1).write.parquet(f"{path}/frequencies")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = IdCoder(frequencies)
        keys: list[int] = []
        parts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            sizes = np.fromiter(map(len, parts), "<u4", len(parts))
            body = coder.encode(np.concatenate(parts))
            own = np.array([_NO_KEY if k is None else k for k in keys], "<i8").tobytes()
            head = np.array([len(own), sizes.nbytes, len(body)], "<u4").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([head + own + sizes.tobytes() + body], pa.binary())], names=["block"])

        held = 0
        for batch in batches:
            for k, value in zip(batch.column("key").to_pylist(), batch.column("ids")):
                keys.append(k)
                parts.append(np.frombuffer(value.as_py(), kind))
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    keys, parts, held = [], [], 0
        if keys:
            yield block()

    files = max(1, int(counts.sum()) // FILE_IDS)
    ordered = ids.repartitionByRange(files, "key").sortWithinPartitions("key")
    blocks = ordered.mapInArrow(pack, "block binary")
    # Spark's text writer puts out the bytes of a string as they are.
    blocks.select(F.col("block").cast("string")).write.option("lineSep", "\n").text(f"{path}/ids")


def read_id_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of an id folder: ``key``, ``start``, ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``.

    ``start`` counts the ids of all documents before. Checksums are verified.
    """
    table = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()
    frequencies = np.array([row.frequency for row in table], np.int64)
    more = ", ids array<bigint>" if with_ids else ""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = IdCoder(frequencies)
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                data, at, before = memoryview(content.as_buffer()), 0, 0
                while at < len(data):
                    own, sizes, body = np.frombuffer(data, "<u4", 3, at).tolist()
                    keys = np.frombuffer(data, "<i8", own // 8, at + 12)
                    counts = np.frombuffer(data, "<u4", sizes // 4, at + 12 + own).astype(np.int64)
                    ids = coder.decode(data[at + 12 + own + sizes : at + 12 + own + sizes + body])
                    ends = np.cumsum(counts)
                    sums = [zlib.crc32(ids[e - n : e].astype("<u4")) for e, n in zip(ends.tolist(), counts.tolist())]
                    columns = {
                        "file": pa.array([file] * len(keys), pa.int64()),
                        "key": pa.array(keys, mask=keys == _NO_KEY),
                        "start": pa.array(before + ends - counts),
                        "n_tokens": pa.array(counts),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                    if with_ids:
                        offsets = np.concatenate([[0], ends]).astype(np.int32)
                        columns["ids"] = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int64)))
                    yield pa.RecordBatch.from_pydict(columns)
                    before += int(ends[-1])
                    at += 12 + own + sizes + body + 1

    files = spark.read.format("binaryFile").load(f"{path}/ids").select(
        F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("bigint").alias("file"), "content"
    )
    rows = written(
        files.mapInArrow(unpack, f"file bigint, key bigint, start bigint, n_tokens bigint, ids_crc32 bigint{more}"), "read-ids"
    )
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    offsets = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    columns = ["n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]
    return rows.join(offsets, "file").select("key", (F.col("start") + F.col("offset")).alias("start"), *columns)


def default_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

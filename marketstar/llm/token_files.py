"""Token ids in bit-packed files that a trainer can read at any position.

A file holds blocks of ids, each id in the fewest bits that the vocabulary
needs. Behind the blocks stand their offsets, the documents' ids and where each
document begins. The last 48 bytes, six little-endian 64-bit numbers, say how to
read the rest: a mark, bits of an id, ids of a block, blocks, documents, ids.
"""

from __future__ import annotations

import math
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.bpe_codec import TextEncoder, TrieEncoder
from marketstar.llm.merges import merge_rules, read_tokenizer
from marketstar.llm.texts import text_slices
from marketstar.runtime import default_partitions

MARK = int.from_bytes(b"packedid", "little")
BLOCK_IDS = 1 << 16
#: The library's encodings that a Python worker keeps.
KEPT = 500_000


def bits_for(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids side by side in 64-bit words, the lowest bits first; the last word is filled up with zeros."""
    cycle = 64 // math.gcd(bits, 64)
    words = cycle * bits // 64
    rows = np.zeros(-(-len(ids) // cycle) * cycle, np.uint64)
    rows[: len(ids)] = ids
    rows = rows.reshape(-1, cycle)
    out = np.zeros((len(rows), words), "<u8")
    for i in range(cycle):
        word, shift = divmod(i * bits, 64)
        out[:, word] |= rows[:, i] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
    return out.ravel()[: -(-len(ids) * bits // 64)]


def unpack_ids(packed: np.ndarray, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids that ``pack_ids`` has put into the words."""
    cycle = 64 // math.gcd(bits, 64)
    words = cycle * bits // 64
    rows = np.zeros(-(-count // cycle) * words, np.uint64)
    rows[: len(packed)] = packed[: len(rows)]
    rows = rows.reshape(-1, words)
    out = np.empty((len(rows), cycle), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for i in range(cycle):
        word, shift = divmod(i * bits, 64)
        value = rows[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | rows[:, word + 1] << np.uint64(64 - shift)
        out[:, i] = value & mask
    return out.ravel()[:count]


class LibraryEncoder(TrieEncoder):
    """Leaves the encoding of each distinct word to the tokenizers library."""

    def __init__(self, content: bytes, keep: int):
        from tokenizers import Tokenizer

        super().__init__(content, keep)
        self.model = Tokenizer.from_str(content.decode()).model

    def _encode(self, words: set[str]) -> Iterator[tuple[str, list[int]]]:
        return ((word, [token.id for token in self.model.tokenize(word)]) for word in words)


@lru_cache(1)
def _library_encoder(content: bytes) -> TextEncoder:
    return TextEncoder(LibraryEncoder(content, KEPT), KEPT)


def open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a folder, given as a path or an address. ``s3a``, as Hadoop says, is ``s3``."""
    if folder.startswith("s3a://"):
        folder = f"s3://{folder.removeprefix('s3a://')}"
    return pa.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


class TokenFileWriter:
    """Writes one file from front to back, holding no more than a block of ids."""

    def __init__(self, folder: str, name: str, bits: int, block_ids: int = BLOCK_IDS):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        self.out = system.open_output_stream(f"{path}/{name}")
        self.bits, self.block_ids = bits, block_ids
        self.rest = np.zeros(0, np.uint32)
        self.offsets, self.documents, self.begins, self.ids = [0], [], [], 0

    def _block(self, ids: np.ndarray) -> None:
        packed = pack_ids(ids, self.bits)
        self.out.write(packed.tobytes())
        self.offsets.append(self.offsets[-1] + packed.nbytes)

    def add(self, documents: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        ends = self.ids + np.cumsum(lengths)
        self.documents.append(np.asarray(documents, "<i8"))
        self.begins.append((ends - lengths).astype("<i8"))
        self.ids += len(ids)
        self.rest = np.concatenate((self.rest, ids))
        full = len(self.rest) // self.block_ids * self.block_ids
        for first in range(0, full, self.block_ids):
            self._block(self.rest[first : first + self.block_ids])
        self.rest = self.rest[full:]

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        documents = np.concatenate(self.documents)
        self.out.write(np.array(self.offsets, "<i8").tobytes() + documents.tobytes() + np.concatenate(self.begins).tobytes())
        ends = [MARK, self.bits, self.block_ids, len(self.offsets) - 1, len(documents), self.ids]
        self.out.write(np.array(ends, "<i8").tobytes())
        self.out.close()


class TokenFile:
    """Reads the ids of any stretch of a file by way of the block offsets."""

    def __init__(self, path: str):
        folder, _, name = path.rpartition("/")
        system, where = open_folder(folder)
        self.file = system.open_input_file(f"{where}/{name}")
        size = self.file.size()
        mark, self.bits, self.block_ids, blocks, documents, self.ids = np.frombuffer(self.file.read_at(48, size - 48), "<i8").tolist()
        if mark != MARK:
            raise ValueError(f"{path} is no file of packed token ids")
        index = np.frombuffer(self.file.read_at(8 * (blocks + 1 + 2 * documents), size - 48 - 8 * (blocks + 1 + 2 * documents)), "<i8")
        self.offsets, self.documents = index[: blocks + 1], index[blocks + 1 : blocks + 1 + documents]
        self.begins = np.append(index[blocks + 1 + documents :], self.ids)

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids from position ``first`` up to, and without, ``last``."""
        if first >= last:
            return np.zeros(0, np.uint32)
        block, end = first // self.block_ids, -(-last // self.block_ids)
        raw = self.file.read_at(int(self.offsets[end] - self.offsets[block]), int(self.offsets[block]))
        ids = []
        for b in range(block, end):
            words = np.frombuffer(raw, "<u8")[(self.offsets[b] - self.offsets[block]) // 8 : (self.offsets[b + 1] - self.offsets[block]) // 8]
            ids.append(unpack_ids(words, min(self.block_ids, self.ids - b * self.block_ids), self.bits))
        return np.concatenate(ids)[first - block * self.block_ids : last - block * self.block_ids]


def write_token_files(
    texts: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Encode all texts and write their ids to files in ascending order of the documents' ids.

    ``folder`` is one that all executors can write to. ``end_id`` follows each
    document; a null or empty text has that id alone. The result lists the
    files as (part, path, n_ids), in order of part. A task that runs again
    writes a file under a new name, and only the files in the list count.
    Rows whose id is null come first and are stored under the smallest number.
    Rows that share an id stand in the order of their texts. An empty table
    gives no files.
    """
    content = read_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    spark = texts.sparkSession
    rules = merge_rules(content)
    bits = bits_for(1 + max([end_id, *rules.ids.values(), *rules.special.values()]))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part = None, 0
        for batch in text_slices(batches, "text", 4 << 20):
            if writer is None:
                part = batch.column("part")[0].as_py()
                name = f"part-{part:06d}-{uuid.uuid4().hex}.ids"
                writer = TokenFileWriter(folder, name, bits)
            end = np.uint32(end_id).tobytes()
            encoded = [ids + end for ids in _library_encoder(content)(batch.column("text").to_pylist())]
            documents = batch.column("id").fill_null(-(2**63)).to_numpy(zero_copy_only=False)
            writer.add(documents, np.frombuffer(b"".join(encoded), "<u4"), np.array([len(x) // 4 for x in encoded]))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"], "n_ids": [writer.ids]})

    ordered = (
        texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange(default_partitions(spark), "id")
        .sortWithinPartitions("id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    files = ordered.mapInArrow(written, "part int, path string, n_ids long")
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document in the listed files, as (id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it. The checksum covers the
    document's ids as little-endian unsigned 32-bit numbers.
    """
    spark = files.sparkSession
    listed = sorted(files.collect(), key=lambda row: row["part"])  # one row a file
    starts = np.cumsum([0, *(row["n_ids"] for row in listed)]).tolist()
    rows = [(i, row["path"], start) for i, (row, start) in enumerate(zip(listed, starts))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                begins, i = file.begins, 0
                while i < len(file.documents):
                    j = max(i + 1, int(np.searchsorted(begins, begins[i] + (1 << 20), "right")) - 1)
                    ids = memoryview(file.read(begins[i], begins[j]).astype("<u4")).cast("B")
                    cuts = (4 * (begins[i : j + 1] - begins[i])).tolist()
                    yield pa.RecordBatch.from_pydict({
                        "id": pa.array(file.documents[i:j]),
                        "start": pa.array(begins[i:j] + row["before"]),
                        "n_tokens": pa.array(np.diff(begins[i : j + 1])),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                    })
                    i = j

    paths = spark.createDataFrame(rows, "file int, path string, before long").repartitionById(max(1, len(rows)), "file")
    out = paths.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")
    return out.withColumn("id", F.when(F.col("id") != -(2**63), F.col("id"))).withColumnRenamed("id", id_column)

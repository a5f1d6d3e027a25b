"""Token ids of documents in binary files that give quick access to single, short documents.

Every document is compressed by itself, with a Zstandard dictionary trained on
serialized ids of a sample and shared by all files, so short documents stay small
and each can be read alone. A file holds, one after the other:

    one frame per document: its ids as little-endian integers of `width` bytes
    the index: an Arrow stream with id, end (of the frame) and n_tokens per document
    the footer: where the index begins, `width`, the SHA-256 of the dictionary, `MAGIC`

The dictionary lies beside the files as dictionary-<SHA-256>.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrace.llm.packing import tokenizer
from celltrace.llm.samples import sample_rows, text_slices

MAGIC = b"TOKENIDS"
FOOTER = struct.Struct("<QB32s8s")
DICTIONARY_BYTES = 64 << 10
#: Documents that the dictionary is trained on, and the bytes taken of each.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_BYTES = 4 << 10
#: Tokens after which a task begins another file.
FILE_TOKENS = 64 << 20
#: Bytes of ids that a task hands on at a time when it reads.
READ_BYTES = 4 << 20


def filesystem(path: str):
    """The file system of a path or URI, and the path in it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for documents like the samples; of too few samples, their own bytes."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3, d=8, k=64).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _compression(dictionary: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


class TokenFileWriter:
    """Appends documents to an open binary stream."""

    def __init__(self, stream, dictionary: bytes, width: int):
        import zstandard

        self.stream, self.width, self.hash = stream, width, hashlib.sha256(dictionary).digest()
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=_compression(dictionary))
        self.ids: list[pa.Scalar] = []
        self.ends: list[int] = []
        self.sizes: list[int] = []
        self.n_tokens = 0

    def add(self, doc_id: pa.Scalar, tokens: np.ndarray) -> None:
        frame = self.compressor.compress(tokens.astype(f"<u{self.width}").tobytes())
        self.stream.write(frame)
        self.ids.append(doc_id)
        self.ends.append((self.ends[-1] if self.ends else 0) + len(frame))
        self.sizes.append(len(tokens))
        self.n_tokens += len(tokens)

    def finish(self) -> None:
        """Write index and footer, and close the stream."""
        ids = pa.array([i.as_py() for i in self.ids], self.ids[0].type)
        index = pa.RecordBatch.from_arrays([ids, pa.array(self.ends, pa.int64()), pa.array(self.sizes, pa.int64())],
                                           names=["id", "end", "n_tokens"])
        with pa.ipc.new_stream(self.stream, index.schema) as writer:
            writer.write_batch(index)
        self.stream.write(FOOTER.pack(self.ends[-1], self.width, self.hash, MAGIC))
        self.stream.close()


class TokenFile:
    """Reads single documents of a file; only the index is held in memory."""

    def __init__(self, folder: str, name: str):
        import zstandard

        files, root = filesystem(folder)
        self.file = files.open_input_file(f"{root}/{name}")
        size = self.file.size()
        at, self.width, digest, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{name} holds no token ids")
        self.index = pa.ipc.open_stream(self.file.read_at(size - FOOTER.size - at, at)).read_all().combine_chunks()
        self.ends = self.index.column("end").to_numpy()
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_compression(load_dictionary(folder, digest.hex())))

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self.file.close()

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, i: int) -> np.ndarray:
        """The ids of document number `i` of the file."""
        return self.read(i, i + 1)[0]

    def read(self, first: int, end: int) -> list[np.ndarray]:
        """The ids of the documents from number `first` to before `end`, in one access."""
        bounds = np.concatenate([[0], self.ends])[first:end + 1]
        frames = memoryview(self.file.read_at(int(bounds[-1] - bounds[0]), int(bounds[0])))
        return [np.frombuffer(self.decompressor.decompress(frames[a:b]), f"<u{self.width}").astype("<u4")
                for a, b in zip(bounds - bounds[0], bounds[1:] - bounds[0])]


@lru_cache(maxsize=4)
def load_dictionary(folder: str, digest: str) -> bytes:
    """The dictionary with this SHA-256."""
    files, root = filesystem(folder)
    with files.open_input_stream(f"{root}/dictionary-{digest}") as stream:
        content = stream.read()
    if hashlib.sha256(content).hexdigest() != digest:
        raise ValueError(f"dictionary {digest} is damaged")
    return content


def write_token_files(docs: DataFrame, vocabulary: str, end_token: int, folder: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the token ids of all `docs` in ascending order of id; returns (part, number, name, documents, n_tokens) per file.

    Each text gets `end_token` at its end; a null text counts as empty, so it is that token alone. Null ids come first,
    and rows that share an id follow each other. `folder` is a path or URI that all executors can write to, `vocabulary` a
    tokenizers .json file that they can read. Only files named in the result count: a task that is run again writes new
    ones, so save the result before reading it twice. No documents, no files.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def encode(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for ids in tokenizer(vocabulary).ids(batch.column("text")):
            yield np.append(ids, np.uint32(end_token))

    def serialize(batches):
        for batch in text_slices(batches):
            width = id_width(vocabulary, end_token)
            samples = [ids[:SAMPLE_BYTES // width].astype(f"<u{width}").tobytes() for ids in encode(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(samples, pa.binary())], names=["ids"])

    sample = sample_rows(texts, "id", SAMPLE_DOCUMENTS).select("text").mapInArrow(serialize, "ids binary")
    dictionary = train_dictionary([bytes(r.ids) for r in sample.collect()])  # 9 MB at most
    files, root = filesystem(folder)
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/dictionary-{hashlib.sha256(dictionary).hexdigest()}") as stream:
        stream.write(dictionary)

    def write(batches):
        files, root = filesystem(folder)
        part, number, writer = TaskContext.get().partitionId(), 0, None
        for batch in text_slices(batches):
            for doc_id, ids in zip(batch.column("id"), encode(batch), strict=True):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.tokens"
                    writer = TokenFileWriter(files.open_output_stream(f"{root}/{name}"), dictionary, id_width(vocabulary, end_token))
                writer.add(doc_id, ids)
                if writer.n_tokens >= FILE_TOKENS:
                    yield close(writer, part, number, name)
                    number, writer = number + 1, None
        if writer is not None:
            yield close(writer, part, number, name)

    def close(writer: TokenFileWriter, part: int, number: int, name: str) -> pa.RecordBatch:
        writer.finish()
        columns = {"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "name": [name],
                   "documents": [len(writer.ids)], "n_tokens": [writer.n_tokens]}
        return pa.RecordBatch.from_pydict(columns)

    order = ["id", F.xxhash64("text")]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(
        write, "part int, number int, name string, documents long, n_tokens long")


def id_width(vocabulary: str, end_token: int) -> int:
    """Bytes that every id of the vocabulary fits in."""
    return 2 if max(len(tokenizer(vocabulary).begins) - 1, end_token) < 1 << 16 else 4


def read_token_files(spark: SparkSession, files: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """(id, start, ids) of every document in the `files` that `write_token_files` returned.

    `start` counts the tokens of all documents before it, `ids` holds its own as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file, not per document
    placed = files.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with TokenFile(folder, name) as file:
                    yield from _documents(file, start)

    return placed.repartition(files.count() or 1).mapInArrow(read, f"id {id_type}, start long, ids binary")


def _documents(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
    sizes = file.index.column("n_tokens").to_numpy()
    starts = start + np.cumsum(sizes) - sizes
    slices = np.flatnonzero(np.diff(starts * 4 // READ_BYTES)) + 1
    for a, b in zip([0, *slices], [*slices, len(sizes)]):
        yield pa.RecordBatch.from_arrays(
            [file.index.column("id").slice(a, b - a).combine_chunks(), pa.array(starts[a:b]),
             pa.array([ids.tobytes() for ids in file.read(a, b)], pa.binary())], names=["id", "start", "ids"])

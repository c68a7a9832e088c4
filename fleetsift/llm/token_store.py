"""On-disk store of token ids, compressed per document with a shared Zstandard dictionary.

A store is a folder containing:

- `shards/*.bin`: `FSTOKEN1`, the SHA-256 of the dictionary, then one Zstandard frame per document, sorted by `doc_id`.
  A frame holds the document's token ids as little-endian unsigned integers.
- `index/<attempt>` (Parquet): one row per document with its `shard`, the `offset` and `length` of its frame,
  `n_tokens`, and `start`, the total number of tokens in all preceding documents.
- `format.json`: the Base64-encoded `dictionary`, its `dictionary_sha256`, `id_bytes` (2 or 4), and the path of the
  committed `index`. This file is the commit marker: it is written last, atomically, and alone marks the store complete.

The dictionary lets short documents compress as well as a large file, and the index allows reading one in a single seek.
Tasks open shards through PyArrow, so the folder must be on a shared mount, HDFS, S3 or GCS.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetsift import folders
from fleetsift.cluster import (
    materialize_and_join,
    discarding_intermediates,
    materialize,
    small_arrow_batches,
)
from fleetsift.llm.arrays import lengths_to_offsets
from fleetsift.llm.corpus import sample_by_id, select_texts
from fleetsift.llm.parcels import bucket_count
from fleetsift.llm.texts import binary_array, chunks
from fleetsift.llm.tokenizing import Encoder

MAGIC = b"FSTOKEN1"

_INDEX_SCHEMA = (
    "doc_id long, shard string, offset long, length long, n_tokens long, start long"
)
_CHUNK_BYTES = 1 << 20
_SHORT_TEXT_BYTES = 8 << 10
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class FrameFormat:
    """The compression dictionary and token id width needed to read or write a store's frames."""

    dictionary: bytes
    id_bytes: int

    @property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def compressor(self) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary)
        )

    def id_column(self, payloads: list[bytes], packed: bool) -> pa.Array:
        """Build an Arrow column of token ids, widened to 32 bits, from decompressed frames."""
        ids = np.frombuffer(b"".join(payloads), f"<u{self.id_bytes}").astype("<i4")
        offsets = (
            lengths_to_offsets([len(payload) for payload in payloads]) // self.id_bytes
        )
        return (
            binary_array(ids, 4 * offsets).cast(pa.binary())
            if packed
            else pa.ListArray.from_arrays(offsets, ids)
        )


@dataclass(frozen=True)
class _Serializer:
    """Tokenizes texts and serializes their token ids to bytes.

    The tokenizer is broadcast so each worker loads it only once, because every copy leaks a cache that is never freed.
    """

    tokenizer: Broadcast
    end_id: int
    id_bytes: int

    def each(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, list[bytes]]]:
        """Yield document ids and their serialized token ids, one chunk at a time."""
        encoder = None
        for batch in chunks(batches, _CHUNK_BYTES):
            encoder = encoder or Encoder(self.tokenizer.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], self.end_id).astype(f"<u{self.id_bytes}")
            offsets = offsets + np.arange(len(offsets))
            yield batch["doc_id"], [
                ids[start:end].tobytes() for start, end in pairwise(offsets)
            ]
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain the word cache's pages.
        del encoder
        pa.default_memory_pool().release_unused()


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    dictionary_bytes: int = 110 << 10,
    dictionary_sample: int = 2000,
    shard_bytes: int = 64 << 20,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new store in ascending `doc_id` order.

    The dictionary is trained on at most `dictionary_sample` texts of up to 8 KB. Each shard holds the tokens for at
    most roughly `shard_bytes` of text. Each task attempt writes its own file and only successful attempts are indexed,
    so a lost executor leaves an orphaned file at worst. For the same reason, a job interrupted at any point can be
    safely rerun against the same folder.

    Rows are not deduplicated, because a data mix repeats documents on purpose; rows with the same `doc_id` are ordered
    by text. A null or empty text is stored as just `end_id`. Rows with a null `doc_id` are dropped. An empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    if set(folders.list_names(spark, folder)) - {"shards", "index"}:
        raise FileExistsError(f"{folder} holds a complete store, or other files.")
    tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
    max_token_id = max(end_id, *tokenizer.get_vocab().values())
    serializer = _Serializer(
        spark.sparkContext.broadcast(tokenizer),
        end_id,
        2 if max_token_id < 1 << 16 else 4,
    )

    is_short = F.octet_length("text") <= _SHORT_TEXT_BYTES
    total_bytes, n_short_texts = texts.agg(
        F.sum(F.octet_length("text")), F.count_if(is_short)
    ).first()
    sample = sample_by_id(
        texts.filter(is_short), dictionary_sample / max(n_short_texts, 1)
    )
    sample = sample.orderBy(F.xxhash64("doc_id"), "text").limit(dictionary_sample)
    frame_format = FrameFormat(
        _train_dictionary(sample, serializer, dictionary_bytes), serializer.id_bytes
    )

    n_shards = max(
        bucket_count(total_bytes or 0, shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    index_folder = f"index/{uuid.uuid4().hex}"
    with discarding_intermediates(spark), small_arrow_batches(spark):
        local_index = materialize(
            _write_shards(
                sorted_texts, _shard_folder_uri(spark, folder), serializer, frame_format
            )
        )
        shard_totals = local_index.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
        shard_offsets = shard_totals.select(
            "shard",
            (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"),
        )
        index = materialize_and_join(local_index, shard_offsets, ["shard"]).withColumn(
            "start", F.col("start") + F.col("before")
        )
        index.select(*local_index.columns).write.parquet(f"{folder}/{index_folder}")
    metadata = {
        "dictionary": base64.b64encode(frame_format.dictionary).decode(),
        "dictionary_sha256": hashlib.sha256(frame_format.dictionary).hexdigest(),
        "id_bytes": frame_format.id_bytes,
        "index": index_folder,
    }
    folders.publish_text(spark, folder, "format.json", json.dumps(metadata))


def read_token_store(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, `start` and `ids` for every document in a store, or only for those in `doc_ids`.

    `ids` is an array, or a binary column of little-endian 32-bit integers if `packed` is set. Only the requested frames
    are decompressed. Reading fails if a shard is corrupt or was written with a different dictionary.
    """
    metadata = json.loads(folders.read_text(spark, f"{folder}/format.json"))
    shards_uri = _shard_folder_uri(spark, folder)
    frame_format = FrameFormat(
        base64.b64decode(metadata["dictionary"]), metadata["id_bytes"]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(shards_uri)
        decompressor = frame_format.decompressor()
        entries = chain.from_iterable(
            batch.sort_by("start").to_pylist() for batch in batches
        )
        for shard, shard_entries in groupby(entries, itemgetter("shard")):
            with file_system.open_input_file(f"{path}/{shard}") as file:
                if file.read(len(frame_format.header)) != frame_format.header:
                    raise ValueError(
                        f"{shard} was not written with this store's dictionary."
                    )
                for _, batch_entries in groupby(
                    shard_entries, lambda entry: entry["start"] // _IDS_PER_BATCH
                ):
                    batch_entries = list(batch_entries)
                    ids = frame_format.id_column(
                        [
                            decompressor.decompress(frame)
                            for frame in _read_frames(file, batch_entries)
                        ],
                        packed,
                    )
                    yield pa.RecordBatch.from_pylist(batch_entries).select(
                        ["doc_id", "start"]
                    ).append_column("ids", ids)

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/{metadata['index']}")
    filtered_index = (
        index
        if doc_ids is None
        else index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    )
    return filtered_index.mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _read_frames(file: pa.NativeFile, entries: list[dict]) -> Iterator[bytes]:
    """Fetch the frames for nearby index entries in a shard with a single range read."""
    base_offset = entries[0]["offset"]
    data = file.read_at(
        entries[-1]["offset"] + entries[-1]["length"] - base_offset, base_offset
    )
    return (
        data[
            entry["offset"]
            - base_offset : entry["offset"]
            - base_offset
            + entry["length"]
        ]
        for entry in entries
    )


def _shard_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the shard folder, so that PyArrow resolves the same file system as Spark."""
    file_system, path = folders.resolve_hadoop_path(spark, f"{folder}/shards")
    return file_system.makeQualified(path).toUri().toASCIIString()


def _train_dictionary(sample: DataFrame, serializer: _Serializer, size: int) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, serialized in serializer.each(batches):
            yield pa.record_batch({"ids": pa.array(serialized, pa.binary())})

    with small_arrow_batches(sample.sparkSession):
        samples = (
            sample.mapInArrow(serialize, "ids binary").toArrow()["ids"].to_pylist()
        )
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, for which Zstandard accepts any bytes.
        return MAGIC + b"".join(samples)[:size]


def _write_shards(
    sorted_texts: DataFrame,
    shards: str,
    serializer: _Serializer,
    frame_format: FrameFormat,
) -> DataFrame:
    """Write each partition as a shard and return its index rows, with `start` relative to the shard."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, path = FileSystem.from_uri(shards)
        file_system.create_dir(path)
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        compressor, start = frame_format.compressor(), 0
        with file_system.open_output_stream(f"{path}/{shard_name}") as file:
            file.write(frame_format.header)
            for doc_ids, serialized in serializer.each(chain([first_batch], batches)):
                frames = [compressor.compress(ids) for ids in serialized]
                byte_offsets = file.tell() + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                token_offsets = start + lengths_to_offsets(
                    [len(ids) // frame_format.id_bytes for ids in serialized]
                )
                file.write(b"".join(frames))
                start = token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": [shard_name] * len(frames),
                        "offset": byte_offsets[:-1],
                        "length": np.diff(byte_offsets),
                        "n_tokens": np.diff(token_offsets),
                        "start": token_offsets[:-1],
                    }
                )

    return sorted_texts.mapInArrow(write_shard, _INDEX_SCHEMA)

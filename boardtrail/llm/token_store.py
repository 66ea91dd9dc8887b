"""Compressed binary storage for token ids, with random access by document.

Each document is stored as a separate zstandard frame. A dictionary trained on serialized ids offsets the lower
compression ratio of short frames compared with whole files. Directory layout::

    dictionary.zstd                    the shared dictionary
    frames/<shard>-<start>-<hash>.bin  b"TOKZ", the dictionary's SHA-256, then frames in ascending doc_id order
    index/                             Parquet: each document's file, offset, length and number of tokens
    manifest.json                      id type, dictionary hash and tokens per shard; written last
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length, xxhash64

from boardtrail.llm.arrays import lengths_to_offsets, slice_by_weight, find_run_bounds
from boardtrail.llm.tasks import (
    Batches,
    Columns,
    doc_id,
    map_batches,
    sample_ids,
    rebatch_by_bytes,
    sanitize_text,
)
from boardtrail.llm.token_encoding import TextEncoder
from boardtrail.llm.words import flatten_bytes
from boardtrail.sources import folders
from boardtrail.sources.file_io import Store

_MAGIC = b"TOKZ"
_DICTIONARY = "dictionary.zstd"
_MANIFEST = "manifest.json"
_SHORT_TEXT_BYTES = 4096
_ENCODE_BATCH_BYTES = 1 << 21
_FILE_BYTES = 1 << 24
_READ_BYTES = 1 << 20
_INDEX_SCHEMA = "doc_id bigint, shard int, file string, offset bigint, length bigint, shard_start bigint, n_tokens bigint"


@dataclass(frozen=True)
class TokenStore:
    """A token store in the directory ``root``, which must be accessible from every executor."""

    spark: SparkSession
    root: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_documents: int = 20_000,
        sample_size: int = 2000,
        dictionary_bytes: int = 1 << 16,
        level: int = 3,
    ) -> None:
        """Tokenize ``docs`` and write them to a new store. The directory must not exist.

        The dictionary is trained on the short texts in a sample of at most ``sample_size`` documents. Null or empty
        text encodes to just ``end_id``, and long text is not truncated. Rows are not deduplicated; null ids sort
        first, and ties on id are broken by frame bytes. Empty input produces an empty store. Task retries are
        idempotent because files are content-addressed and only become visible once the index references them.
        """
        if folders.exists(self.spark, self.root):
            raise FileExistsError(self.root)
        uri = folders.qualify_path(self.spark, self.root)
        encoder = TextEncoder(self.spark, tokenizer_path, end_id)
        texts = docs.select(doc_id(), sanitize_text())
        dictionary = _train_dictionary(
            texts, encoder, sample_size, dictionary_bytes, level
        )
        digest = hashlib.sha256(dictionary).digest()
        num_shards = max(1, math.ceil(texts.count() / shard_documents))
        splits = texts.approxQuantile(
            "doc_id", [i / num_shards for i in range(num_shards)], 0.05 / num_shards
        )[1:]

        def compress(batches: Batches) -> Iterator[Columns]:
            compressor = zstandard.ZstdCompressor(
                level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
            )
            for batch in rebatch_by_bytes(batches, _ENCODE_BATCH_BYTES):
                serialized = encoder.encode(batch["text"]).to_pylist()
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": np.searchsorted(
                        splits, batch["doc_id"].fill_null(-(2**63)).to_numpy()
                    ),
                    "n_tokens": [
                        len(ids) // encoder.id_type.itemsize for ids in serialized
                    ],
                    "frame": list(map(compressor.compress, serialized)),
                }

        frames = map_batches(
            texts, compress, "doc_id bigint, shard int, n_tokens bigint, frame binary"
        )
        sorted_frames = frames.repartitionById(
            num_shards, "shard"
        ).sortWithinPartitions("doc_id", "frame")
        index = map_batches(
            sorted_frames,
            lambda batches: _write_shard(batches, uri, _MAGIC + digest),
            _INDEX_SCHEMA,
        )
        index.write.parquet(f"{self.root}/index")
        shard_tokens = dict(self.index().groupBy("shard").sum("n_tokens").collect())
        manifest = {
            "id_type": encoder.id_type.str,
            "end_id": end_id,
            "dictionary_sha256": digest.hex(),
            "shard_tokens": [shard_tokens.get(shard, 0) for shard in range(num_shards)],
        }
        Store(uri).write(_DICTIONARY, dictionary)
        Store(uri).write(_MANIFEST, json.dumps(manifest, indent=2).encode())

    def index(self) -> DataFrame:
        """Read the index that maps each document to the location of its frame."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.root}/index")

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the documents whose index rows match ``condition``.

        ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
        Only matching frames are read. Raises an error if the dictionary or a file does not belong to this store.
        """
        uri = folders.qualify_path(self.spark, self.root)
        manifest = json.loads(Store(uri).read_range(_MANIFEST))
        dictionary = Store(uri).read_range(_DICTIONARY)
        digest = hashlib.sha256(dictionary).digest()
        shard_starts = lengths_to_offsets(manifest["shard_tokens"])
        if digest.hex() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {self.root} is not the one that its manifest names"
            )

        def decompress(batches: Batches) -> Iterator[Columns]:
            store = Store(uri)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for rows in (
                rows for batch in batches for rows in _group_adjacent_frames(batch)
            ):
                serialized = map(
                    decompressor.decompress, _read_frames(store, rows, _MAGIC + digest)
                )
                yield {
                    "doc_id": rows["doc_id"],
                    "start": shard_starts[rows["shard"].to_numpy()]
                    + rows["shard_start"].to_numpy(),
                    "ids": [
                        np.frombuffer(ids, manifest["id_type"]).astype("<u4").tobytes()
                        for ids in serialized
                    ],
                }

        return map_batches(
            self.index().filter(condition),
            decompress,
            "doc_id bigint, start bigint, ids binary",
        )


def _train_dictionary(
    texts: DataFrame, encoder: TextEncoder, sample_size: int, size: int, level: int
) -> bytes:
    """Train a zstandard dictionary on serialized ids, falling back to the raw samples if there are too few."""

    def encode(batches: Batches) -> Iterator[Columns]:
        return (
            {"ids": encoder.encode(batch["text"])}
            for batch in rebatch_by_bytes(batches)
        )

    sampled_texts = texts.join(
        sample_ids(texts, "doc_id", sample_size), "doc_id", "left_semi"
    )
    short_texts = sampled_texts.filter(octet_length("text") <= _SHORT_TEXT_BYTES)
    samples = (
        map_batches(short_texts, encode, "ids binary")
        .orderBy(xxhash64("ids"))
        .limit(sample_size)
        .toArrow()
    )
    serialized = samples["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(
            size, serialized, k=64, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(serialized)[:size]


def _write_shard(batches: Batches, uri: str, header: bytes) -> Iterator[Columns]:
    """Write one shard's sorted frames as files of bounded size, and yield their index rows."""

    def assign_file_numbers() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in rebatch_by_bytes(batches, column="frame"):
            yield total_bytes // _FILE_BYTES, batch
            total_bytes += len(flatten_bytes(batch["frame"])[0])

    store, token_offset = Store(uri), 0
    for _, file_batches in groupby(assign_file_numbers(), key=lambda pair: pair[0]):
        rows = pa.concat_batches([batch for _, batch in file_batches])
        (frames, offsets), starts = flatten_bytes(
            rows["frame"]
        ), token_offset + lengths_to_offsets(rows["n_tokens"].to_numpy())
        path = f"frames/{rows['shard'][0].as_py():06d}-{token_offset:012d}-{xxhash.xxh3_64_hexdigest(frames)}.bin"
        store.write(path, b"".join([header, frames]))
        yield {column: rows[column] for column in ("doc_id", "shard", "n_tokens")} | {
            "file": pa.repeat(path, len(rows)),
            "offset": len(header) + offsets[:-1],
            "length": np.diff(offsets),
            "shard_start": starts[:-1],
        }
        token_offset = starts[-1]


def _group_adjacent_frames(index: pa.RecordBatch) -> Batches:
    """Yield groups of index rows whose frames are contiguous and can be fetched in one bounded range read."""
    lengths = index["length"].to_numpy()
    gaps = index["offset"].to_numpy() - lengths_to_offsets(lengths)[:-1]
    for start, end in pairwise(
        find_run_bounds(pc.dictionary_encode(index["file"]).indices.to_numpy(), gaps)
    ):
        yield from (
            index[start:end][row_slice]
            for row_slice in slice_by_weight(lengths[start:end], _READ_BYTES)
        )


def _read_frames(store: Store, rows: pa.RecordBatch, header: bytes) -> list[bytes]:
    path = rows["file"][0].as_py()
    bounds = lengths_to_offsets(rows["length"].to_numpy()).tolist()
    if store.read_range(path, 0, len(header)) != header:
        raise ValueError(f"{path} was not written with this store's dictionary")
    content = store.read_range(path, rows["offset"][0].as_py(), bounds[-1])
    return [content[start:end] for start, end in pairwise(bounds)]

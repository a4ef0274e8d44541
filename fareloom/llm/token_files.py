"""Write a corpus as compressed token ids in document order, and read it back.

Documents are range-partitioned by id into shards, and each shard is written as one file of blocks
in the :mod:`fareloom.llm.range_coder` format. Parquet is only the container: each row holds a
block, the ids and lengths of its documents, and its offset in the shard. This lets Spark's commit
protocol handle executor failures, and lets any block be located and decoded independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.llm.arrays import RaggedArray, lengths_to_offsets
from fareloom.llm.frames import broadcast_if_small
from fareloom.llm.range_coder import (
    CorruptBlockError,
    decode_block,
    encode_block,
    ids_crc32,
)
from fareloom.llm.tasks import (
    arrow_schema,
    to_record_batch,
    iter_chunks,
    configure_workers,
    sanitize_text,
)
from fareloom.llm.token_counts import Vocabulary
from fareloom.session import materialize_to_parquet

BLOCKS_SCHEMA = "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<int>, block binary"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_MAX_REMEMBERED_BYTES = 56 << 20
_SLOTS = 1 << 22


class _CachingEncoder:
    """Per-task text encoder with a size-bounded cache of token ids by pre-token.

    Each pre-token hashes to three candidate slots, and the first free one stores its cache row
    index. Strings are compared on every hit, so a hash collision can only cause re-encoding.
    """

    def __init__(self, vocabulary: Vocabulary, eos_id: int) -> None:
        self._vocabulary = vocabulary
        self._end_id = eos_id
        self._forget()

    def _forget(self) -> None:
        # Free slots point to row 0, a null sentinel that never matches.
        self._slots = np.zeros(_SLOTS, np.int32)
        self._known, self._ids = pa.nulls(1, pa.large_string()), pa.nulls(
            1, pa.large_binary()
        )

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        """Return each pre-token's 32-bit token ids, packed into one binary value."""
        if self._known.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        pretoken_bytes = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, pretoken_bytes), np.uint64
        ).view(np.int64)
        candidate_slots = [(hashes >> shift) & (_SLOTS - 1) for shift in (0, 21, 42)]
        cache_rows = np.zeros(len(distinct), np.int32)
        misses = np.arange(len(distinct))
        for slots in candidate_slots:
            cache_rows[misses] = self._slots[slots[misses]]
            is_mismatch = pc.not_equal(
                self._known.take(cache_rows[misses]), distinct.take(misses)
            )
            misses = misses[is_mismatch.fill_null(True).to_numpy(zero_copy_only=False)]

        cache_rows[misses], uncached = len(self._known) + np.arange(
            len(misses)
        ), distinct.take(misses)
        self._known = pa.concat_arrays([self._known, uncached])
        self._ids = pa.concat_arrays(
            [self._ids, self._vocabulary.encode_each(uncached).as_binaries()]
        )
        for slots in candidate_slots:
            to_insert = misses[self._slots[slots[misses]] == 0]
            self._slots[slots[to_insert]] = cache_rows[to_insert]
            misses = misses[self._slots[slots[misses]] != cache_rows[misses]]
        return self._ids.take(cache_rows)

    def __call__(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        distinct, indices = self._vocabulary.pretokens(chunk["text"])
        packed_ids = RaggedArray.of_bytes(self._ids_of(distinct).take(indices.values))
        offsets = packed_ids.offsets[indices.offsets] // 4
        ids_with_eos = np.insert(
            packed_ids.values.view(np.int32), offsets[1:], self._end_id
        )
        ids = RaggedArray(ids_with_eos, offsets + np.arange(len(offsets)))
        return pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids.as_lists()})


def _rebatch_into_blocks(
    batches: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of whole documents, closing each once it has at least ``block_ids`` ids."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        end_offsets = np.cumsum(buffer["ids"].value_lengths())
        while (last_idx := int(np.searchsorted(end_offsets, block_ids))) < len(
            end_offsets
        ):
            yield buffer[: last_idx + 1]
            buffer = buffer[last_idx + 1 :]
            end_offsets = end_offsets[last_idx + 1 :] - end_offsets[last_idx]
    if buffer:
        yield buffer


def write_token_files(
    docs_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eos_id: int,
    block_ids: int = 1 << 21,
    shard_bytes: int = 256 << 20,
) -> None:
    """Write the token ids of each full text, followed by ``eos_id``, to the new directory ``path``.

    Documents are sorted by ascending ``doc_id`` (nulls first), with ties broken by text. Duplicate
    rows are all written. Null or empty text is written as just ``eos_id``. Each file covers about
    ``shard_bytes`` of text, or less if needed to use all cores. Other columns are ignored, and
    empty input produces no blocks.
    """
    spark = docs_df.sparkSession
    schema = arrow_schema(BLOCKS_SCHEMA)
    configure_workers(spark)
    vocab_size = max(vocabulary.size, eos_id + 1)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(vocabulary, eos_id)
        offset = 0
        encoded_chunks = (
            encoder(chunk) for batch in batches for chunk in iter_chunks(batch)
        )
        for block_docs in _rebatch_into_blocks(encoded_chunks, block_ids):
            ids = RaggedArray.of_lists(block_docs["ids"])
            row = {
                "shard": [TaskContext.get().partitionId()],
                "offset": [offset],
                "n_ids": [len(ids.values)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(block_docs)], block_docs["doc_id"]
                ),
                "lengths": [ids.lengths],
                "block": [encode_block(ids.values, vocab_size)],
            }
            yield to_record_batch(row, schema)
            offset += len(ids.values)

    n_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / shard_bytes)
    )
    (
        docs_df.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(n_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", sanitize_text())
        .mapInArrow(encode_partition, BLOCKS_SCHEMA)
        # Rows are large, so use small row groups to let many tasks read one file in parallel.
        .write.option("parquet.block.size", 8 << 20)
        .option("parquet.page.size.row.check.min", 1)
        .option("parquet.enable.dictionary", False)
        .parquet(path, compression="none")
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and validate every block in a directory written by :func:`write_token_files`.

    Returns one row per document with ``doc_id``, ``start`` (its token offset in the corpus),
    ``n_tokens``, the ``ids_crc32`` checksum and, if ``with_ids`` is true, ``ids``. A corrupt block
    fails the job.
    """
    configure_workers(spark)
    ddl = f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA
    schema = arrow_schema(ddl)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                lengths = row["lengths"].values.to_numpy()
                ids = RaggedArray(
                    decode_block(row["block"].as_py()), lengths_to_offsets(lengths)
                )
                if ids.offsets[-1] != len(ids.values):
                    raise CorruptBlockError(
                        "A token block does not fit its list of documents"
                    )
                columns = {
                    "doc_id": row["doc_ids"].values,
                    "start": row["start"].as_py() + ids.offsets[:-1],
                    "n_tokens": lengths,
                    "ids_crc32": list(map(ids_crc32, ids.rows())),
                    "ids": ids.as_lists(),
                }
                yield to_record_batch(columns, schema)

    blocks_df = spark.read.schema(BLOCKS_SCHEMA).parquet(path)
    # The unpartitioned window is safe because it has only one row per file.
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_sizes_df = blocks_df.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_offsets_df = materialize_to_parquet(
        shard_sizes_df.select("shard", shard_offset.alias("before"))
    )
    return (
        blocks_df.join(
            broadcast_if_small(shard_offsets_df, 32 * shard_offsets_df.count()), "shard"
        )
        .select(
            (F.col("before") + F.col("offset")).alias("start"),
            "doc_ids",
            "lengths",
            "block",
        )
        .mapInArrow(decode_partition, ddl)
    )

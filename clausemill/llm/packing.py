"""Pack documents into fixed-length training sequences using online sum-of-squares bin packing.

Each item is placed to minimize the sum of squared counts of partially filled sequences at each fill level
(Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps gaps of every size available,
so later items tend to fill them exactly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    concat,
    expr,
    lit,
    spark_partition_id,
)

from clausemill.llm.bpe import StreamEncoder
from clausemill.llm.buffers import as_lists, blocks, lengths_to_offsets, pack
from clausemill.llm.columns import whole_text
from clausemill.llm.vocabularies import BpeVocabulary

_PIECE_COLUMNS = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_INFEASIBLE_COST = 1 << 60
_READ_AHEAD_TOKENS = 1 << 21

Batches = Iterator[pa.RecordBatch]


def pack_documents(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    capacity: int = 1024,
    end_id: int = 0,
    close_gaps: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per document chunk.

    Each document is tokenized and terminated with `end_id`; a null or empty text yields only `end_id`. The output has
    `doc_id`, the document's token count `doc_tokens`, and the chunk's `start`, `length`, `ids` (little-endian 32-bit
    integers), `sequence_id` and `offset`. Duplicate rows and rows with a null ID are packed normally, and other
    columns are dropped. Empty input returns no rows.

    Each partition is tokenized once and packed as an independent stream, without a shuffle. Rows are sorted by ID
    within the partition so that task retries are deterministic. A document is placed whole, or split into full
    sequences and a remainder. Gaps left at the end of a stream would waste 1 to 4% of it, so `close_gaps` splits the
    last documents to fill them, leaving less than one sequence of padding.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    rows = docs.select(col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    streams = rows.sortWithinPartitions("doc_id", "text").withColumn(
        "stream", spark_partition_id()
    )
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_PIECE_COLUMNS}"
    return streams.mapInArrow(
        partial(_pack_stream, StreamEncoder(vocabulary), capacity, end_id, close_gaps),
        schema,
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` padded to `capacity` and its chunk `lengths` in order."""
    grouped = chunks.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS parts")
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = call_function(
        "rpad", concatenated, lit(4 * capacity), lit(pad_id.to_bytes(4, "little"))
    )
    return grouped.select(
        "sequence_id", padded.alias("ids"), col("parts.length").alias("lengths")
    )


class SumOfSquaresPacker:
    """An online bin packer. Ties go to the highest fill level, then to the sequence that reached it most recently."""

    def __init__(self, capacity: int):
        self.room = 0
        self._capacity = capacity
        self._n_sequences = 0
        self._at_level: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence leaves or enters a fill level. Empty and full levels cost 0.
        self._leaving = np.r_[0, np.full(capacity, _INFEASIBLE_COST)]
        self._reaching = np.r_[np.ones(capacity, np.int64), 0]

    def place(
        self, length: int, allow_new_sequence: bool = True
    ) -> tuple[int, int, int]:
        """Place an item and return its sequence ID, its offset in that sequence, and the length placed.

        Only part of the item is placed if it exceeds the capacity or, when no new sequence is allowed, the largest gap.
        """
        min_level = (
            0
            if allow_new_sequence
            else 1 + int((self._leaving[1:] < _INFEASIBLE_COST).argmax())
        )
        length = min(length, self._capacity - min_level)
        max_level = self._capacity - length
        cost_deltas = (
            self._leaving[min_level : max_level + 1]
            + self._reaching[min_level + length :]
        )
        level = max_level - int(cost_deltas[::-1].argmin())
        if level:
            sequence_id = self._at_level[level].pop()
            self._recount(level)
        else:
            sequence_id = self._n_sequences
            self._n_sequences += 1
            self.room += self._capacity
        if level < max_level:
            self._at_level[level + length].append(sequence_id)
            self._recount(level + length)
        self.room -= length
        return sequence_id, level, length

    def _recount(self, level: int) -> None:
        count = len(self._at_level[level])
        self._leaving[level] = 1 - 2 * count if count else _INFEASIBLE_COST
        self._reaching[level] = 1 + 2 * count


def _pack_stream(
    encoder: StreamEncoder,
    capacity: int,
    end_id: int,
    close_gaps: bool,
    batches: Batches,
) -> Batches:
    packer = SumOfSquaresPacker(capacity)
    for rows, buffered_tokens in _read_ahead(_tokenize(encoder, end_id, batches)):
        doc_tokens = rows["ids"].value_lengths().cast(pa.int64())
        chunks = []
        for doc_index, size in enumerate(doc_tokens.to_pylist()):
            start = 0
            while start < size:
                sequence_id, offset, length = packer.place(
                    size - start, buffered_tokens > packer.room or not close_gaps
                )
                chunks.append((doc_index, start, length, sequence_id, offset))
                start += length
                buffered_tokens -= length
        doc_indices, starts, lengths, sequence_ids, offsets = np.array(
            chunks, np.int64
        ).T
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": pack(
                    rows["ids"].flatten().to_numpy().astype("<u4"),
                    lengths_to_offsets(lengths),
                ).cast(pa.binary()),
                "doc_tokens": doc_tokens.take(doc_indices),
                "sequence_id": rows["stream"][0].as_py() << 32 | sequence_ids,
                "offset": offsets,
            }
        )


def _tokenize(encoder: StreamEncoder, end_id: int, batches: Batches) -> Batches:
    for rows in (batch[block] for batch in batches for block in blocks(batch["text"])):
        ids, offsets = encoder.encode(rows["text"])
        terminated_ids = as_lists(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield rows.drop_columns("text").append_column("ids", terminated_ids)


def _read_ahead(batches: Batches) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield each batch with the buffered token count, including its own. Near the end, this is all remaining tokens."""
    buffer, n_tokens = deque(), 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += len(batch["ids"].values)
        while n_tokens - len(buffer[0]["ids"].values) > _READ_AHEAD_TOKENS:
            yield buffer[0], n_tokens
            n_tokens -= len(buffer.popleft()["ids"].values)
    for batch in buffer:
        yield batch, n_tokens
        n_tokens -= len(batch["ids"].values)

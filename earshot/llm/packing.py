"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the sum-of-squares algorithm for bin packing", JACM 2006. The algorithm is
online: it only needs the number of open (partially filled) sequences at each fill level. Documents
are therefore hash-partitioned into shards by id, and each shard is tokenized and packed in a single
pass that emits each sequence as soon as it is full.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import lengths_to_offsets
from earshot.llm.corpus import bind_once, deduplicate_by_key, select_texts
from earshot.llm.tokens import Vocabulary, encode_batches

_ID_TYPE = np.dtype("<u4")
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_PER_BATCH = 512
# Per-document overhead added when sizing shards, so that empty documents also count.
_DOCUMENT_BYTES = 64


class Piece(NamedTuple):
    """A contiguous span of a document's token `ids`, beginning at position `start`."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, start: int, stop: int) -> "Piece":
        """Return the slice [start, stop) of this piece, copied so the source array can be freed."""
        return self._replace(start=self.start + start, ids=self.ids[start:stop].copy())


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    max_padding: float = 0.005,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize `docs` and pack them into sequences of at most `capacity` tokens.

    Returns (sequence_id, n_tokens, token_ids, pieces). `token_ids` holds unpadded little-endian
    unsigned 32-bit ids. `pieces` lists the doc_id, start, length, doc_tokens and offset of each
    span, in order. Every token, including the end-of-document token, belongs to exactly one piece.
    Sequence ids are unique but not consecutive, and the result does not depend on how `docs` is
    partitioned.

    Documents longer than `capacity` are split. Each shard holds about `shard_bytes` of text. If its
    padding fraction exceeds `max_padding`, its least-filled sequences are repacked, which splits a
    few more documents. Set `max_padding=1` to disable repacking.

    A null or empty text yields only the end-of-document token. Rows with a null doc_id are dropped,
    duplicate doc_ids keep the smallest text, and other columns are ignored. Empty input produces no
    sequences. Ties between fill levels are broken in favour of the higher level.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = select_texts(deduplicate_by_key(docs))
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _DOCUMENT_BYTES)).first()[0] or 1
    )
    shards = math.ceil(total_bytes / shard_bytes)
    partitioned = (
        texts.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
        )
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "doc_id")
    )
    fields = ", ".join(f"{name} long" for name in _PIECE_FIELDS)
    schema = f"sequence_id long, n_tokens int, token_ids binary, pieces array<struct<{fields}>>"
    pack_shards = partial(_pack_shards, vocabulary, capacity, max_padding, shards)
    return partitioned.mapInArrow(pack_shards, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its fields, `sequence_id` and slice of `token_ids`."""
    bytes_per_token = _ID_TYPE.itemsize
    pieces = bind_once(
        F.col("token_ids"),
        lambda ids: F.transform(
            "pieces",
            lambda piece: piece.withField(
                "token_ids",
                F.substring(
                    ids,
                    piece.offset * bytes_per_token + 1,
                    piece.length * bytes_per_token,
                ),
            ),
        ),
    )
    return sequences.select("sequence_id", F.inline(pieces))


def choose_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level at which adding `size` tokens minimizes the sum of squared `counts`.

    `counts[level]` is the number of open sequences at that level, excluding empty and full ones.
    Level 0 opens a new sequence. Ties are broken in favour of the higher level.
    """
    source_counts = counts[: len(counts) - size]
    cost_delta = 2 * (counts[size:] - source_counts) + 2
    cost_delta[0] -= 1
    cost_delta[-1] -= 1
    cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def pack_shard(
    documents: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Pack one shard, yielding each sequence as it fills up and the remaining ones at the end."""
    counts = np.zeros(capacity + 1, np.int32)
    open_sequences = defaultdict(list)
    total_tokens = 0
    for document in documents:
        total_tokens += len(document.ids)
        for start in range(0, len(document.ids), capacity):
            piece = document.cut(start, start + capacity)
            level = choose_fill_level(counts, len(piece.ids))
            sequence = open_sequences[level].pop() if level else []
            counts[level] -= level > 0
            sequence.append(piece)
            level += len(piece.ids)
            if level == capacity:
                yield sequence
            else:
                open_sequences[level].append(sequence)
                counts[level] += 1

    remaining = [
        sequence
        for level in sorted(open_sequences)
        for sequence in open_sequences[level]
    ]
    cumulative_free = lengths_to_offsets(
        capacity - np.repeat(np.arange(capacity + 1), counts)
    )
    # Repacking the n least-filled sequences saves one sequence per `capacity` free slots in them.
    padding = cumulative_free[-1] - cumulative_free // capacity * capacity
    is_acceptable = (padding <= max_padding * (total_tokens + padding)) | (
        padding == padding[-1]
    )
    n_repacked = int(is_acceptable.argmax())
    yield from remaining[n_repacked:]
    yield from _fill_sequences(
        [piece for sequence in remaining[:n_repacked] for piece in sequence], capacity
    )


def _fill_sequences(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    sequence, free_slots = [], capacity
    for piece in pieces:
        while len(piece.ids) >= free_slots:
            yield [*sequence, piece.cut(0, free_slots)]
            piece = piece.cut(free_slots, len(piece.ids))
            sequence = []
            free_slots = capacity
        if len(piece.ids):
            sequence.append(piece)
            free_slots -= len(piece.ids)
    if sequence:
        yield sequence


def _pack_shards(
    vocabulary: Vocabulary,
    capacity: int,
    max_padding: float,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    documents = (
        (shard, Piece(doc_id, 0, int(stop - start), ids[start:stop]))
        for batch, ids, offsets in encode_batches(vocabulary, batches)
        for shard, doc_id, start, stop in zip(
            batch["shard"].to_pylist(),
            batch["doc_id"].to_pylist(),
            offsets,
            offsets[1:],
        )
    )
    for shard, group in groupby(documents, key=lambda item: item[0]):
        sequences = enumerate(
            pack_shard((document for _, document in group), capacity, max_padding)
        )
        while chunk := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield _to_record_batch(
                [i * shards + shard for i, _ in chunk], [pieces for _, pieces in chunk]
            )


def _to_record_batch(
    sequence_ids: list[int], sequences: list[list[Piece]]
) -> pa.RecordBatch:
    token_arrays, layouts = [], []
    for pieces in sequences:
        token_arrays.append(
            np.concatenate([piece.ids for piece in pieces]).astype(_ID_TYPE)
        )
        offset, layout = 0, []
        for piece in pieces:
            layout.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        layouts.append(layout)
    piece_type = pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])
    return pa.record_batch(
        {
            "sequence_id": pa.array(sequence_ids, pa.int64()),
            "n_tokens": pa.array(map(len, token_arrays), pa.int32()),
            "token_ids": pa.array([ids.tobytes() for ids in token_arrays], pa.binary()),
            "pieces": pa.array(layouts, pa.list_(piece_type)),
        }
    )

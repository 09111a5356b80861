"""Pack documents into training sequences using best-fit decreasing, following Ding et al. (2024).

A document is split only if it is longer than the context window, into full windows and one remainder.
Chunks are hash-partitioned into groups of bounded size, and each group is packed independently.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns
from lineloom.llm.batches import column_ddl, map_batches, text_bytes
from lineloom.llm.joins import number_duplicates
from lineloom.llm.tokens import ID_BYTES, ids_to_bytes, load_encoder
from lineloom.operators.skew import get_shuffle_partitions


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    group_docs: int = 4096,
) -> DataFrame:
    """Return one row per packed chunk: `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`.

    `ids` holds little-endian unsigned 32-bit token ids. Every document ends with `end_id`, so a null
    or empty text yields just that token. Every row is treated as a document, including duplicates and
    rows with a null id. Chunks of equal length are placed in id order, so the result does not depend
    on partitioning or retries. Sequence ids are unique but may have gaps.

    Texts are tokenized once and their token ids shuffled once. A group holds the chunks of about
    `group_docs` documents, even if a row is heavily duplicated, and its task tracks only the remaining
    capacity of the group's windows. `tokenizer_file` only needs to exist on the driver.
    """
    if window < 1 or group_docs < 1:
        raise ValueError("window and group_docs must be positive")
    num_groups = max(1, math.ceil(docs.count() / group_docs))
    chunks = _tokenize_and_split(
        number_duplicates(docs), tokenizer_file, end_id, window
    )
    sorted_chunks = (
        chunks.withColumn(
            "group", F.pmod(F.xxhash64("doc_id", "repeat", "start", "ids"), num_groups)
        )
        .drop("repeat")
        .repartitionById(
            get_shuffle_partitions(docs),
            (F.col("group") % get_shuffle_partitions(docs)).cast("int"),
        )
        .sortWithinPartitions(
            "group", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = open_windows = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    open_windows = OpenWindows(window)
                window_index, offset = open_windows.place(length)
                sequence_ids.append(window_index * num_groups + group)
                offsets.append(offset)
            packed = batch.drop_columns("group").append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed.append_column("offset", pa.array(offsets, pa.int64()))

    return sorted_chunks.mapInArrow(
        pack_partition,
        f"{sorted_chunks.drop('group').schema.toDDL()}, sequence_id long, offset long",
    )


def to_sequences(chunks: DataFrame, window: int = 2048, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: its `tokens` count, `boundaries` (chunk offsets) and `ids` padded to `window`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        *alias_columns(tokens=F.sum("length"), parts=parts)
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_ids = F.rpad(ids, window * ID_BYTES, F.lit(ids_to_bytes([pad_id])))
    return sequences.select(
        "sequence_id",
        "tokens",
        *alias_columns(boundaries="parts.offset", ids=padded_ids),
    )


class OpenWindows:
    """Partially filled windows, tracked in a segment tree indexed by remaining capacity.

    A leaf stores its capacity if some window has exactly that much free space, and 0 otherwise.
    An internal node stores the maximum of its children.
    """

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.with_room = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fit window, opening a new one if none fits. Returns (window index, offset)."""
        if self.tree[1] < length:
            window_index = self.opened
            free_space = self.capacity
            self.opened += 1
        else:
            free_space = self._tightest(length)
            window_index = self.with_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self.with_room[free_space - length].append(window_index)
            self._refresh(free_space - length)
        return window_index, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.tree[2 * node] < length)
        return node - self.leaves

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.tree[node] = free_space if self.with_room[free_space] else 0
        while node := node // 2:
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])


def _tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int
) -> DataFrame:
    # A broadcast value persists across tasks in a worker, so the encoder and its word cache are reused.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        if "encoder" not in broadcast_tokenizer.value:
            broadcast_tokenizer.value["encoder"] = load_encoder(
                broadcast_tokenizer.value["definition"]
            )
        chunks = []
        for row_index, ids in enumerate(
            broadcast_tokenizer.value["encoder"].encode(batch["text"])
        ):
            ids += ids_to_bytes([end_id])
            num_tokens = len(ids) // ID_BYTES
            for start in range(0, num_tokens, window):
                length = min(window, num_tokens - start)
                chunks.append(
                    (
                        row_index,
                        start,
                        length,
                        ids[start * ID_BYTES : (start + length) * ID_BYTES],
                        num_tokens,
                    )
                )
        row_indices, *chunk_columns = map(pa.array, zip(*chunks))
        doc_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "repeat")
        }
        return doc_columns | dict(
            zip(("start", "length", "ids", "doc_tokens"), chunk_columns)
        )

    schema = f"{column_ddl(docs, 'doc_id')}, repeat long, start long, length long, ids binary, doc_tokens long"
    text = F.make_valid_utf8(text_bytes().cast("string")).alias("text")
    return map_batches(docs.select("doc_id", "repeat", text), tokenize_batch, schema)

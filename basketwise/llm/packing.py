"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Documents are split only when they exceed the maximum sequence length (Ding et al., 2024). Variable-sized bins are
opened based on cost and downsized at the end (Friesen and Langston, 1986; Kang and Park, 2003).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.hashing import bucket
from basketwise.llm.columns import named, text_or_empty
from basketwise.llm.tokens import Vocabulary
from basketwise.llm.words import expand_group_indexes
from basketwise.operators.skew import (
    group_round_robin,
    join_lookup,
    with_duplicate_index,
)
from basketwise.sources.storage import materialize

# Training cost by sequence length: a fixed overhead, a linear token cost and a quadratic attention cost.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096)
}
# Per-row memory overhead in a task, excluding the text.
ROW_BYTES = 128
# Rows are sharded by id and text. Ids with more than this many rows are also salted with a duplicate index.
MAX_ROWS_PER_ID = 16


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``capacity``, ``n_tokens``, ``pieces`` and ``input_ids``.

    ``costs`` maps each allowed capacity to its cost. ``input_ids`` is not padded. ``pieces`` lists its chunks in
    order, each with the source document, the ``start`` token offset in that document and the ``length``. Every token
    of every row appears in exactly one sequence. Each text ends with the end-of-text token, so null and empty texts
    are one token long. Duplicate rows are all packed, null ids are preserved, and equal-length pieces are ordered by
    id and text. Other columns are ignored, and empty input produces no sequences.

    Texts are shuffled once into shards of about ``shard_bytes``, which are tokenized and packed independently. Each
    shard leaves about one sequence partially filled. The shard count depends on data size, not cluster size.
    """
    if not costs or min(costs) < 1:
        raise ValueError("give at least one capacity, and only positive ones")
    costs, ranks = dict(costs), docs.sparkSession.sparkContext.broadcast(
        vocabulary.ranks
    )
    texts = docs.select(
        named(id_column).alias("id"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / shard_bytes)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(
            shard.sort_by([("id", "ascending"), ("text", "ascending")]),
            Vocabulary(ranks.value),
            costs,
        )

    piece_type = f"struct<doc_id: {texts.schema['id'].dataType.simpleString()}, start: long, length: long>"
    schema = f"sequence_id long, capacity long, n_tokens long, pieces array<{piece_type}>, input_ids array<int>"
    return group_round_robin(
        _assign_shards(texts, n_shards), "shard", n_shards
    ).applyInArrow(pack, schema)


def best_fit_decreasing(
    lengths: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, list[int]]:
    """Return the bin index of each item and the capacity of each bin.

    Items are placed longest first, each into the open bin that fits it most tightly. If none fits, a new bin is opened
    with the capacity that has the lowest cost per token, counting only the tokens still available to fill it. Finally,
    each bin is downsized to the cheapest capacity that holds its contents.
    """
    bins = np.empty(len(lengths), np.int64)
    loads = []
    open_bins = []
    order, tokens_left = np.argsort(-lengths, kind="stable"), int(lengths.sum())

    def get_valid_capacities(load: int) -> list[int]:
        return [capacity for capacity in sorted(costs) if capacity >= load]

    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            free_space = min(
                get_valid_capacities(length),
                key=lambda size: costs[size] / min(size, tokens_left),
            )
            bin_idx = len(loads)
            loads.append(0)
        bins[item_idx] = bin_idx
        loads[bin_idx] += length
        tokens_left -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return bins, [min(get_valid_capacities(load), key=costs.get) for load in loads]


def _assign_shards(texts: DataFrame, n_shards: int) -> DataFrame:
    """Add a ``shard`` column. Rows of a hot id may be identical, so they are salted with a duplicate index."""
    keyed_texts = texts.withColumn("key", F.struct("id"))
    hot_keys = materialize(
        keyed_texts.groupBy("key").count().where(F.col("count") > MAX_ROWS_PER_ID)
    )
    if hot_keys.isEmpty():
        salted = texts.withColumn("copy", F.lit(1))
    else:
        normal_rows, hot_rows = (
            join_lookup(keyed_texts, hot_keys, ["key"], how).drop("key")
            for how in ("anti", "semi")
        )
        salted = normal_rows.withColumn("copy", F.lit(1)).unionByName(
            with_duplicate_index(hot_rows)
        )
    row_hash = F.xxhash64("id", "text", F.col("copy").cast("long"))
    return salted.select("id", "text", bucket(row_hash, n_shards).alias("shard"))


def _pack_shard(
    shard: pa.Table, vocabulary: Vocabulary, costs: Mapping[int, float]
) -> pa.Table:
    tokens, token_counts = vocabulary.encode(
        shard["text"].cast(pa.large_binary()).to_pylist()
    )
    max_capacity = max(costs)
    row_idx, piece_idx = expand_group_indexes(-(-token_counts // max_capacity))
    starts = piece_idx * max_capacity
    lengths = np.minimum(token_counts[row_idx] - starts, max_capacity)
    bins, capacities = best_fit_decreasing(lengths, costs)

    order = np.lexsort((-lengths, bins))
    token_offsets = np.concatenate([[0], np.cumsum(lengths)])
    piece_tokens = pa.ListArray.from_arrays(token_offsets, tokens).take(order)
    piece_offsets = np.searchsorted(bins[order], np.arange(len(capacities) + 1))
    sequence_offsets = piece_tokens.offsets.to_numpy()[piece_offsets]
    doc_ids = shard["id"].take(row_idx[order]).combine_chunks()
    pieces = pa.StructArray.from_arrays(
        [doc_ids, starts[order], lengths[order]], ["doc_id", "start", "length"]
    )
    return pa.table(
        {
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + np.arange(len(capacities)),
            "capacity": capacities,
            "n_tokens": np.diff(sequence_offsets).astype(np.int64),
            "pieces": pa.ListArray.from_arrays(piece_offsets, pieces),
            "input_ids": pa.ListArray.from_arrays(
                sequence_offsets, piece_tokens.values
            ),
        }
    )

"""Write token ids to binary shards in training order.

Documents are tokenized, terminated with an EOS token, concatenated and split into fixed-length
sequences. A keyed permutation assigns each sequence a slot, and each slot range is written as a
headerless file of little-endian ids. A trainer reads the files sequentially and can resume at any
slot by computing its offset. The same documents and key produce identical bytes on any cluster.

    shard-000000.bin ...   the sequences
    index/                 a Parquet table of each sequence's location and source documents
    manifest.json          the layout; written last, so the output is incomplete without it
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.llm.expressions import text_bytes
from patchfirst.llm.feistel import FeistelPermutation
from patchfirst.llm.tasks import Rows, compute_column, map_rows
from patchfirst.llm.tokenization import Tokenizer
from patchfirst.operators.lookup import lookup_join
from patchfirst.operators.ranking import with_running_totals
from patchfirst.operators.shaping import evaluate_once
from patchfirst.runtime.scratch import materialize, releasing_shuffles, staged
from patchfirst.sources.files import Folder, to_arrow_uri, escape_glob

_MANIFEST = "manifest.json"
_MAX_TASKS = 50_000


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a sequence."""

    sequences: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)


def write_training_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    key: str,
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    pack_documents: int = 2048,
    waves: int = 2,
) -> DataFrame:
    """Write the shards to ``path``, which must be empty or not exist, and return their index.

    The index has each sequence's ``slot``, ``shard``, ``byte_offset``, ``n_tokens`` before padding,
    ``doc_ids`` and ``crc32``. Documents are hashed into packs of about ``pack_documents``, and only
    the last sequence of a pack is padded, with EOS tokens. Empty or null text produces a single EOS
    token, duplicate rows are preserved, and empty input produces no shards. Document ids must be
    integers or null. A row with more copies than fit in one pack is spread across several packs.

    Shards are written in up to ``waves`` batches to limit how much token data is shuffled at once.
    Each file is renamed to its final path only when complete, and a retried task rewrites it.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.matching("", "*"):
        raise FileExistsError(f"{path} is not empty")
    folder.make()
    dtype = "<u2" if len(tokenizer.model.surfaces) <= 1 << 16 else "<u4"
    eos_id = tokenizer.model.control_ids["</s>"]
    layout = ShardLayout(0, sequence_tokens, shard_sequences, dtype, eos_id, key)

    sequences = staged(_pack_sequences(docs, tokenizer, layout, pack_documents))
    layout = replace(layout, sequences=sequences.count())
    slotted_df = _with_slots(sequences, FeistelPermutation(layout.sequences, key))
    wave_size = max(1, math.ceil(layout.shards / waves))
    for start in range(0, max(layout.shards, 1), wave_size):
        index_df = _write_wave(
            slotted_df, range(start, start + wave_size), folder.path, layout
        )
        with releasing_shuffles(spark):
            index_df.write.parquet(folder.path_of("index"), mode="append")
    folder.write_text(_MANIFEST, json.dumps(asdict(layout), indent=2))
    return spark.read.parquet(escape_glob(folder.path_of("index")))


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``first_slot``. Does not require a Spark session."""
    fs, root = _resolve_file_system(path)
    with fs.open_input_stream(f"{root}/{_MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    slots = range(first_slot, layout.sequences)
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.shard_sequences
    ):
        with fs.open_input_file(f"{root}/{_shard_name(shard)}") as file:
            for slot in shard_slots:
                offset = slot % layout.shard_sequences * layout.stride
                yield np.frombuffer(file.read_at(layout.stride, offset), layout.dtype)


def _pack_sequences(
    docs: DataFrame, tokenizer: Tokenizer, layout: ShardLayout, pack_documents: int
) -> DataFrame:
    """Pack documents into unpadded sequences, keyed by ``pack`` and ``number`` within the pack."""
    num_packs = max(1, math.ceil(docs.count() / pack_documents))
    tokenized_df = _collapse_hot_key_duplicates(
        docs.select("doc_id", "text"), pack_documents
    ).select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_packs)).alias("home"),
        F.col("doc_id").cast("long"),
        _token_bytes(tokenizer, layout).alias("tokens"),
        "copies",
        F.least(F.ceil(F.col("copies") / pack_documents), F.lit(_MAX_TASKS)).alias(
            "lots"
        ),
    )
    salted_df = tokenized_df.withColumn(
        "lot", F.expr("explode(sequence(0, lots - 1))")
    ).selectExpr(
        f"(home + lot) % {num_packs} AS pack",
        "doc_id",
        "tokens",
        "(copies + lot) DIV lots AS copies",
    )
    return map_rows(
        salted_df.repartition("pack").sortWithinPartitions("pack", "doc_id", "tokens"),
        partial(_split_packs_into_sequences, stride=layout.stride),
        "pack long, number long, doc_ids array<long>, tokens binary",
    )


def _collapse_hot_key_duplicates(docs: DataFrame, threshold: int) -> DataFrame:
    """Add a ``copies`` count, collapsing duplicate rows for ids with more than ``threshold`` rows.

    Hot keys are detected without reading the text column, and only their rows are shuffled.
    """
    keyed_df = docs.withColumn("id_hash", F.xxhash64("doc_id"))
    hot_keys = staged(
        keyed_df.groupBy("id_hash").count().filter(F.col("count") > threshold)
    )
    single_copy = F.lit(1).cast("long").alias("copies")
    if hot_keys.isEmpty():
        return docs.select("*", single_copy)
    joined_df = lookup_join(keyed_df, hot_keys, ["id_hash"], "left")
    is_hot_key = F.col("count").isNotNull()
    deduped_df = (
        joined_df.filter(is_hot_key)
        .groupBy(*docs.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        joined_df.filter(~is_hot_key)
        .select(*docs.columns, single_copy)
        .unionByName(deduped_df)
    )


def _token_bytes(tokenizer: Tokenizer, layout: ShardLayout) -> Column:
    def encode_with_eos(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        offsets = ids.offsets.to_numpy()
        tokens = np.insert(
            ids.values.to_numpy().astype(layout.dtype), offsets[1:], layout.end_id
        )
        byte_offsets = (
            offsets + np.arange(len(offsets), dtype=np.int32)
        ) * tokens.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    return compute_column(encode_with_eos, "binary", text_bytes())


def _split_packs_into_sequences(documents: Rows, stride: int) -> Rows:
    for pack, pack_rows in groupby(documents, itemgetter(0)):
        sequence_number, doc_ids, buffer = 0, [], b""
        for _, doc_id, tokens, _ in chain.from_iterable(
            repeat(row, row[-1]) for row in pack_rows
        ):
            offset = 0
            while offset < len(tokens):
                chunk = tokens[offset : offset + stride - len(buffer)]
                doc_ids.append(doc_id)
                buffer = buffer + chunk
                offset = offset + len(chunk)
                if len(buffer) == stride:
                    yield pack, sequence_number, doc_ids, buffer
                    sequence_number = sequence_number + 1
                    doc_ids = []
                    buffer = b""
        if buffer:
            yield pack, sequence_number, doc_ids, buffer


def _with_slots(sequences: DataFrame, permutation: FeistelPermutation) -> DataFrame:
    """Assign each sequence a global index across packs, then permute the indices into slots."""

    @F.arrow_udf("long")
    def to_slot(indices: pa.Array) -> pa.Array:
        return pa.array(permutation(indices.to_numpy()))

    pack_sizes = sequences.groupBy("pack").agg(F.count("*").alias("size"))
    running_totals = with_running_totals(
        pack_sizes, ["pack"], {"through": F.col("size")}
    )
    pack_offsets = materialize(
        running_totals.selectExpr("pack", "through - size AS start")
    )
    slot_exprs = {"slot": to_slot(F.col("start") + F.col("number"))}
    slotted_df = evaluate_once(
        lookup_join(sequences, pack_offsets, ["pack"]), slot_exprs
    )
    return slotted_df.select("slot", "doc_ids", "tokens")


def _write_wave(
    slotted_df: DataFrame, shards: range, path: str, layout: ShardLayout
) -> DataFrame:
    """Return the index rows for a shard range. Evaluating them writes the shard files."""
    num_partitions = min(len(shards), _MAX_TASKS)
    shard_offset_sql = f"(slot DIV {layout.shard_sequences} - {shards.start})"
    partitioned_df = (
        slotted_df.filter(F.expr(shard_offset_sql).between(0, len(shards) - 1))
        .repartitionById(
            num_partitions,
            F.expr(f"int({shard_offset_sql} * {num_partitions} DIV {len(shards)})"),
        )
        .sortWithinPartitions("slot")
    )
    return map_rows(
        partitioned_df,
        partial(_write_files, path=path, layout=layout),
        "slot long, shard int, byte_offset long, n_tokens int, doc_ids array<long>, crc32 long",
    )


def _write_files(sequences: Rows, path: str, layout: ShardLayout) -> Rows:
    fs, root = _resolve_file_system(path)
    eos_bytes = np.array(layout.end_id, layout.dtype).tobytes()
    for shard, shard_rows in groupby(
        sequences, lambda row: row[0] // layout.shard_sequences
    ):
        temp_path = f"{root}/.{_shard_name(shard)}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for slot, doc_ids, tokens in shard_rows:
                n_tokens = len(tokens) // len(eos_bytes)
                record = tokens + eos_bytes * (layout.sequence_tokens - n_tokens)
                yield slot, shard, file.tell(), n_tokens, doc_ids, zlib.crc32(record)
                file.write(record)
        fs.move(temp_path, f"{root}/{_shard_name(shard)}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it."""
    return (
        FileSystem.from_uri(to_arrow_uri(path))
        if ":/" in path
        else (LocalFileSystem(), path)
    )

import zlib
from collections import Counter

import numpy as np
import pytest

from patchfirst.llm import queries, training_shards
from patchfirst.llm.feistel import FeistelPermutation
from patchfirst.llm.training_shards import (
    ShardLayout,
    read_sequences,
    write_training_shards,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_random_text,
    stored,
    with_colliding_columns,
)

END = 2
SMALL_SHARD_OPTIONS = {"sequence_tokens": 64, "shard_sequences": 50}
ROWS = [(n, make_random_text(n, 7 * n)) for n in range(40)]


def read_shard_bytes(shard_dir) -> list[bytes]:
    return [file.read_bytes() for file in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(FeistelPermutation(size, "key")(np.arange(size))) == list(range(size))


def test_permutation_is_pseudorandom_and_deterministic_per_key():
    indices = np.arange(10_000)
    slots = FeistelPermutation(10_000, "a")(indices)
    assert (
        FeistelPermutation(10_000, "a")(indices[700:703]).tolist()
        == slots[700:703].tolist()
    )
    for other in (indices, np.roll(slots, 1), FeistelPermutation(10_000, "b")(indices)):
        assert abs(np.corrcoef(slots, other)[0, 1]) < 0.05
    assert 2**40 < FeistelPermutation(2**50 + 1, "a")(indices).max() <= 2**50
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a")(np.array([5]))


def test_inverting_permutation_recovers_documents(spark, tokenizer, library, tmp_path):
    shard_dir = tmp_path / "a folder [1]"
    write_training_shards(
        documents(spark, ROWS), tokenizer, str(shard_dir), "key", **SMALL_SHARD_OPTIONS
    )
    sequences = np.array(list(read_sequences(str(shard_dir))))
    unshuffled = sequences[
        FeistelPermutation(len(sequences), "key")(np.arange(len(sequences)))
    ]
    expected = [token for _, text in ROWS for token in [*library.encode(text), END]]
    assert unshuffled.ravel().tolist() == expected + [END] * (-len(expected) % 64)

    *full_sizes, last_size = map(len, read_shard_bytes(shard_dir))
    assert (
        len(full_sizes) > 3
        and set(full_sizes) == {50 * 64 * 2}
        and 0 < last_size <= 50 * 64 * 2
    )
    for slot in (1, 50, 137, len(sequences)):
        resumed = [
            sequence.tolist() for sequence in read_sequences(str(shard_dir), slot)
        ]
        assert resumed == sequences[slot:].tolist()
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, ROWS), tokenizer, str(shard_dir), "key")


def test_shard_bytes_depend_on_key_but_not_partitioning(spark, tokenizer, tmp_path):
    def write_and_read(name, docs, key, waves):
        path = str(tmp_path / name)
        write_training_shards(
            docs,
            tokenizer,
            path,
            key,
            pack_documents=6,
            waves=waves,
            **SMALL_SHARD_OPTIONS,
        )
        return read_shard_bytes(tmp_path / name)

    baseline = write_and_read("first", documents(spark, ROWS, 1), "a", 1)
    assert write_and_read("second", documents(spark, ROWS[::-1], 7), "a", 3) == baseline
    assert write_and_read("third", documents(spark, ROWS, 1), "b", 1) != baseline


def test_index_covers_all_tokens_of_edge_case_documents(
    spark, tokenizer, library, tmp_path
):
    docs = with_colliding_columns(documents(spark, make_edge_case_documents()))
    index = write_training_shards(
        docs, tokenizer, str(tmp_path), "key", shard_sequences=40, pack_documents=3
    ).collect()
    shards = read_shard_bytes(tmp_path)
    token_counts = Counter()
    for row in index:
        record = shards[row.shard][row.byte_offset : row.byte_offset + 4096]
        assert (row.shard, row.byte_offset // 4096) == divmod(row.slot, 40)
        assert zlib.crc32(record) == row.crc32
        token_counts.update(np.frombuffer(record, "<u2")[: row.n_tokens].tolist())
    assert sorted(row.slot for row in index) == list(range(len(index)))
    assert {i for row in index for i in row.doc_ids} == {
        i for i, _ in make_edge_case_documents()
    }
    encoded_with_eos = (
        [*library.encode(text or ""), END] for _, text in make_edge_case_documents()
    )
    assert token_counts == Counter(token for ids in encoded_with_eos for token in ids)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicate_rows_are_distributed_across_packs(spark, tokenizer, library, doc_id):
    rows = ROWS[:10] + [(doc_id, "the same text")] * 1003
    layout = ShardLayout(
        0, sequence_tokens=4096, shard_sequences=1, dtype="<u2", end_id=END, key=""
    )
    packs = training_shards._pack_sequences(
        documents(spark, rows), tokenizer, layout, 50
    ).collect()
    assert len({pack.pack for pack in packs}) == len(packs) == 21
    assert max(len(pack.doc_ids) for pack in packs) <= 58
    assert Counter(i for pack in packs for i in pack.doc_ids) == Counter(
        i for i, _ in rows
    )
    tokens = np.frombuffer(b"".join(pack.tokens for pack in packs), "<u2").tolist()
    assert Counter(tokens) == Counter(
        t for _, text in rows for t in [*library.encode(text), END]
    )


def test_interrupted_task_leaves_no_partial_shard(tmp_path):
    layout = ShardLayout(
        3, sequence_tokens=2, shard_sequences=3, dtype="<u2", end_id=END, key=""
    )

    def start_attempt():
        sequences = ((slot, [], bytes([slot, 0])) for slot in range(3))
        return training_shards._write_files(sequences, str(tmp_path), layout)

    interrupted = start_attempt()
    assert [next(interrupted)[0], next(interrupted)[0]] == [0, 1]
    assert read_shard_bytes(tmp_path) == []
    assert list(start_attempt()) == list(start_attempt())
    interrupted.close()
    assert read_shard_bytes(tmp_path) == [
        np.array([0, END, 1, END, 2, END], "<u2").tobytes()
    ]


def test_empty_input_writes_no_shards(spark, tokenizer, tmp_path):
    assert write_training_shards(
        documents(spark, []), tokenizer, str(tmp_path), "key"
    ).isEmpty()
    assert list(read_sequences(str(tmp_path))) == []


def test_writes_full_corpus(spark, data_dir, library, tmp_path):
    index = queries.training_sequences(spark, data_dir, str(tmp_path)).collect()
    texts = [text for (text,) in stored(data_dir, "documents", "text")]
    assert sum(row.n_tokens for row in index) == sum(
        len(ids) + 1 for ids in library.encode(texts)
    )
    assert sum(map(len, read_shard_bytes(tmp_path))) == 4096 * len(index)

"""Tests for virtual-slot sharding and slot map versioning."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.helpers import collect_sorted_rows, get_sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tiffinhouse.llm.queries import shard_manifest
from tiffinhouse.llm.sharding import (
    assign_shards,
    balance_shards,
    load_slot_map,
    record_size,
    write_shards,
)


def make_variable_length_docs(spark, n_rows: int = 20_000):
    return spark.range(n_rows).selectExpr(
        "id AS doc_id", "concat(id, repeat('x', int(id % 97))) AS text"
    )


def measure_shard_imbalance(docs_df, slot_map) -> float:
    shard_sizes = [
        size
        for _, size in assign_shards(docs_df, slot_map)
        .groupBy("shard")
        .agg(F.sum(record_size()))
        .collect()
    ]
    assert len(shard_sizes) == slot_map.n_shards
    return (max(shard_sizes) - min(shard_sizes)) * len(shard_sizes) / sum(shard_sizes)


def test_manifest_lists_all_documents_in_balanced_shards_with_contiguous_slots(spark):
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    rows = shard_manifest(spark, get_sample_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        text_bytes = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            "bytes",
            None,
        )
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text_bytes].add(row.shard)
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.02 * min(shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_rebalancing_moves_few_slots_and_retains_all_versions(spark, tmp_path):
    docs_df = make_variable_length_docs(spark)
    map_dir = str(tmp_path / "map")
    initial_map = balance_shards(docs_df, 8, map_dir)
    assert balance_shards(docs_df, 8, map_dir) == initial_map
    scaled_up_map = balance_shards(docs_df, 9, map_dir)
    scaled_down_map = balance_shards(docs_df, 6, map_dir)
    assert [load_slot_map(spark, map_dir, version) for version in (1, 2, None)] == [
        initial_map,
        scaled_up_map,
        scaled_down_map,
    ]
    assert all(
        measure_shard_imbalance(docs_df, slot_map) <= 0.01
        for slot_map in (initial_map, scaled_up_map, scaled_down_map)
    )
    target_shards = [
        after
        for before, after in zip(initial_map.shard_of_slot, scaled_up_map.shard_of_slot)
        if before != after
    ]
    assert set(target_shards) == {8} and len(target_shards) <= 4096 / 9
    assert all(
        before >= 6
        for before, after in zip(
            scaled_up_map.shard_of_slot, scaled_down_map.shard_of_slot
        )
        if before != after
    )


def test_skew_from_new_rows_triggers_rebalancing(spark, tmp_path):
    initial_map = balance_shards(make_variable_length_docs(spark), 8, str(tmp_path))
    skewed_df = make_variable_length_docs(spark).union(
        make_df(spark, [(-1, "y" * 60_000)])
    )
    assert (
        measure_shard_imbalance(skewed_df, initial_map) > 0.2
        and measure_shard_imbalance(
            skewed_df, balance_shards(skewed_df, 8, str(tmp_path))
        )
        <= 0.01
    )


def test_duplicates_exceeding_shard_size_are_spread_across_shards(spark, tmp_path):
    docs_df = make_variable_length_docs(spark).withColumn(
        "text", expr("if(doc_id % 3 = 0, repeat('z', 50), text)")
    )
    slot_map = balance_shards(docs_df, 24, str(tmp_path))
    assert (
        len(slot_map.spread_texts) == 1
        and measure_shard_imbalance(docs_df, slot_map) <= 0.01
    )


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "y" * 3_000_000]), (4, "one"), (None, None)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "shard", "size", "text_hash"
    )
    write_shards(
        docs_df,
        balance_shards(docs_df, 3, str(tmp_path / "map")),
        str(tmp_path / "out"),
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "size"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "size")
    assert set(collect_sorted_rows(written_df, "shard")) == {(0,), (1,), (2,)}


def test_empty_input_gets_uniform_slot_map_and_invalid_arguments_raise(spark, tmp_path):
    slot_map = balance_shards(make_df(spark, []), 4, str(tmp_path))
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 1024)
    assert assign_shards(make_df(spark, []), slot_map).collect() == []
    with pytest.raises(ValueError):
        balance_shards(make_df(spark, []), 5000, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_slot_map(spark, str(tmp_path), 2)

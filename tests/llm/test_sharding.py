import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit

from connsift.llm.sharding import (
    FAN_IN,
    assign_shards,
    merge_by_differencing,
    write_shards,
)
from connsift.sources.tables import create_small_dataframe
from tests.llm.texts import DOC_SCHEMA, collect_sorted, create_documents_df


def group_by_shard(rows):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return rows_by_shard


def loads_after_differencing(sizes, num_shards):
    loads = np.zeros((len(sizes), num_shards), np.int64)
    loads[:, 0] = sizes
    return sorted(np.bincount(merge_by_differencing(loads)[:, 0], sizes, num_shards))


def test_differencing_balances_better_than_greedy_assignment():
    # Greedily assigning each item to the less loaded of two shards gives loads of 13 and 17.
    assert loads_after_differencing([8, 7, 6, 5, 4], 2) == [14, 16]
    assert loads_after_differencing([8, 7, 6, 5, 4], 3) == [8, 11, 11]


@pytest.mark.parametrize("fan_in", [FAN_IN, 30])
def test_balances_shard_bytes_and_colocates_duplicates(spark, fan_in):
    rng = random.Random(5)
    texts = [f"{i}" + "é" * rng.randint(0, 900) for i in range(1_500)] + ["copy"] * 750
    rows = collect_sorted(
        assign_shards(create_documents_df(spark, texts), 7, fan_in=fan_in)
    )
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert [row.size for row in rows] == [len(text.encode()) + 8 for text in texts]
    assert len(shard_sizes) == 7 and max(shard_sizes) - min(
        shard_sizes
    ) <= 0.0002 * max(shard_sizes)
    assert len({row.shard for row in rows if row.text == "copy"}) == 1


def test_tie_breaking_is_independent_of_row_order(spark):
    docs_df = create_documents_df(spark, [f"{i:03}" for i in range(60)] * 2)
    assert collect_sorted(assign_shards(docs_df, 4)) == collect_sorted(
        assign_shards(docs_df.sort(desc("doc_id")).coalesce(1), 4)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    edge_case_rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "x" * 2_000_000),
    ]
    docs_df = create_small_dataframe(spark, edge_case_rows, DOC_SCHEMA).withColumns(
        {"shard": lit("x"), "_group": lit(5), "part": lit(6)}
    )
    rows = assign_shards(docs_df, 24).collect()
    assert sorted(map(len, group_by_shard(rows).values())) == [1, 2, 2, 2]
    assert {(row["_group"], row.part) for row in rows} == {(5, 6)}
    assert assign_shards(create_documents_df(spark, []), 24).collect() == []


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, map(str, range(100, 190))), 3),
        f"{tmp_path}/shards",
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))

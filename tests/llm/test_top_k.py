import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import fetch_sql_rows
from tests.support import create_df, rows
from tiffin.llm import queries
from tiffin.llm.top_k import _ShardSearch, quantize, top_k
from tiffin.sql_specs import get_sql_spec


def create_vectors_df(spark, records):
    df = create_df(spark, "vec_id bigint, vector array<bigint>", records)
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in ("score", "rank", "block", "shard", "query_id")
        }
    )


def brute_force_top_k(query_records, candidate_records, k, skip_own_id=True):
    expected = []
    for query_id, query in sorted(query_records):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in candidate_records
            if vec_id != query_id or not skip_own_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return expected


def test_sample_matches_sql_spec(spark, sample):
    assert (
        rows(queries.nearest_vectors(spark, sample))
        == fetch_sql_rows(get_sql_spec("nearest_vectors"), sample)
        != []
    )


@pytest.mark.parametrize(
    ("k", "lists", "skip_own_id"),
    [(1, 1, True), (7, 3, True), (5, 9, False), (500, 2, True)],
)
def test_many_blocks_and_shards_with_ties_and_negative_scores(
    spark, k, lists, skip_own_id
):
    rng = random.Random(k)
    records = [
        (n, [rng.randint(0, 4) for _ in range(6)] if n % 3 else [3] * 6)
        for n in range(-20, 130)
    ]
    records += [(200, [0] * 6), (201, [-1, -2, -3, -1, -1, -1]), (202, [9]), (203, [])]
    query_records = records[::9][:-1] + records[-4:]
    result_df = top_k(
        create_vectors_df(spark, query_records),
        create_vectors_df(spark, records),
        k,
        skip_own_id,
        lists,
        block_rows=6,
        shard_rows=25,
    )
    assert rows(result_df) == brute_force_top_k(query_records, records, k, skip_own_id)


def test_scores_are_exact_beyond_float_precision(spark):
    records = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    assert rows(
        top_k(create_vectors_df(spark, records), create_vectors_df(spark, records), 1)
    ) == brute_force_top_k(records, records, 1)


def test_overflow_check_ignores_excluded_self_matches(spark):
    records = [(1, [2_560_000_000, 0]), (2, [64, 1]), (3, [-3, 2])]
    assert rows(
        top_k(create_vectors_df(spark, records), create_vectors_df(spark, records), 2)
    ) == brute_force_top_k(records, records, 2)
    with pytest.raises(Exception, match="62 bits"):
        top_k(
            create_vectors_df(spark, records),
            create_vectors_df(spark, records),
            2,
            skip_own_id=False,
        )


def test_cutoff_prunes_most_dot_products_after_first_phase(spark, monkeypatch):
    first_phase_count, later_phase_count = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    class CountingShardSearch(_ShardSearch):
        def _score_lists(self, block, shard, cutoffs):
            for queries, ids, partial_scores in super()._score_lists(
                block, shard, cutoffs
            ):
                (
                    later_phase_count
                    if "cutoff" in block.column_names
                    else first_phase_count
                ).add(len(queries) * len(ids))
                yield queries, ids, partial_scores

    rng = random.Random(0)
    records = [
        (n, [rng.randint(-9, 9) * (1 + n % 13) for _ in range(8)]) for n in range(2000)
    ]
    monkeypatch.setattr(_ShardSearch, "over", CountingShardSearch.over)
    result_df = top_k(
        create_vectors_df(spark, records[:40]),
        create_vectors_df(spark, records),
        5,
        shard_rows=100,
    )
    assert rows(result_df) == brute_force_top_k(records[:40], records, 5)
    assert (
        first_phase_count.value == 40 * 2000
        and later_phase_count.value < first_phase_count.value / 5
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_embeddings = [
        None,
        [0.5, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [-math.inf, 0.0],
    ]
    records = [
        (1, [0.5, -0.01]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, 3),
    ]
    quantized_df = quantize(
        create_df(spark, "vec_id bigint, embedding array<float>", records), 64
    )
    assert rows(top_k(quantized_df, quantized_df, 20)) == [
        (1, 1, 2, 32 * 64 - 64),
        (2, 1, 1, 32 * 64 - 64),
    ]


def test_empty_queries_or_candidates(spark):
    single_row_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        rows(top_k(single_row_df, empty_df, 3))
        == rows(top_k(empty_df, single_row_df, 3))
        == rows(top_k(single_row_df, single_row_df, 3))
        == []
    )

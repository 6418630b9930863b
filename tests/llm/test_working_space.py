"""Tests that passage deduplication keeps peak disk usage low."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from holdfast.llm import overlap_search, passages


def variants(spark):
    """Build synthetic near-duplicates: a unique prefix followed by a shared template with one word changed."""
    rng, rows = random.Random(3), []
    for doc_id in range(30):
        words = [f"word{position}" for position in range(90)]
        words[rng.randrange(90)] = f"other{doc_id % 4}"
        rows.append(
            (
                doc_id,
                " ".join(
                    [*(f"own{doc_id}x{position}" for position in range(20)), *words]
                ),
            )
        )
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_staged_text_is_deleted_before_search_and_batching_preserves_results(
    spark, monkeypatch
):
    stored_columns = set()

    def search_spy(runs, regions, *args):
        scratch_dir = Path(urlparse(regions.inputFiles()[0]).path).parents[1]
        stored_columns.update(
            name
            for file in scratch_dir.rglob("part-*.parquet")
            for name in pq.read_schema(file).names
        )
        return overlap_search.earlier_matches(runs, regions, *args)

    monkeypatch.setattr(passages, "earlier_matches", search_spy)
    batched_rows = sorted(passages.remove_repeated_passages(variants(spark)).collect())
    assert "shingles" in stored_columns and "text" not in stored_columns
    assert sum(bool(row.spans) for row in batched_rows) > 20

    monkeypatch.setattr(overlap_search, "_TURNS", 1)
    assert (
        sorted(passages.remove_repeated_passages(variants(spark)).collect())
        == batched_rows
    )


def test_hot_shingle_join_covers_all_tile_pairs_in_bounded_batches(spark):
    tiles_df = spark.range(12, numPartitions=1)
    join_sides = (
        tiles_df.selectExpr("7 AS shingle", f"id AS {side}_tile", f"9 AS {side}_rows")
        for side in ("ours", "theirs")
    )
    batches = [
        batch_df.select("ours_tile", "theirs_tile").collect()
        for batch_df in overlap_search._join_tiles(*join_sides)
    ]
    assert sorted(pair for batch in batches for pair in batch) == [
        divmod(i, 12) for i in range(144)
    ]
    assert max(map(len, batches)) <= 40

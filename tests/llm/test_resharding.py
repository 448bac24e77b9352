from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from riskloom.llm.resharding import ShardedCorpus, Transfer, plan_transfers
from riskloom.sources.store import Store
from tests.faults import SimulatedCrash, get_file_mtimes, stop_before_commit
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    make_edge_case_corpus,
    prose,
)

ROWS = [(number, prose(number % 1500, 5 + number % 30)) for number in range(3000)]


def read_and_validate_shards(corpus, expected_rows):
    """Return the stored rows after checking their content, slot contiguity and manifest sizes."""
    actual_rows = corpus.read().collect()
    assert to_multiset((row.doc_id, row.text) for row in actual_rows) == to_multiset(
        expected_rows
    )
    shards = defaultdict(list)
    for row in actual_rows:
        assert row.size == len((row.text or "").encode()) + 1
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    assert corpus.sizes() == {
        shard: sum(row.size for row in shards[shard]) for shard in shards
    }
    return actual_rows


def test_transfers_move_only_excess_bytes_at_minimum_cost():
    sizes = {0: 90, 1: 70, 2: 10}
    capacities = dict.fromkeys(range(4), 50)
    assert sum(transfer.n_bytes for transfer in plan_transfers(sizes, capacities)) == 60
    zone_aware_plan = plan_transfers(
        sizes, capacities, lambda src, dst: 1 if src % 2 == dst % 2 else 9
    )
    assert zone_aware_plan == [Transfer(0, 2, 40), Transfer(1, 3, 20)]
    with pytest.raises(ValueError, match="too small"):
        plan_transfers(sizes, {0: 169})


def test_adding_shard_minimises_data_movement_and_recovers_from_crash(spark, tmp_path):
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.write(make_corpus(spark, ROWS), pmod(F.hash("text"), 3), file_bytes=20_000)
    old_sizes = corpus.sizes()
    capacities = corpus.even_capacities(4)
    with stop_before_commit(), pytest.raises(SimulatedCrash):
        corpus.reshard(capacities)
    corpus, old_mtimes = ShardedCorpus(spark, str(tmp_path)), get_file_mtimes(tmp_path)
    old_shards = {
        row.doc_id: row.shard for row in read_and_validate_shards(corpus, ROWS)
    }
    old_files = set(Store(spark, str(tmp_path)).read("files").select("file").collect())
    assert corpus.sizes() == old_sizes

    result = corpus.reshard(capacities)
    resharded_rows = read_and_validate_shards(corpus, ROWS)
    excess_bytes = sum(size - capacities[shard] for shard, size in old_sizes.items())
    moved_bytes = sum(
        row.size for row in resharded_rows if row.shard != old_shards[row.doc_id]
    )
    assert moved_bytes == result.moved_bytes == pytest.approx(excess_bytes, rel=0.01)
    assert corpus.sizes() == pytest.approx(capacities, rel=0.01)
    assert len({(row.text, row.shard) for row in resharded_rows}) == 1500
    retained_files = old_files & set(
        Store(spark, str(tmp_path)).read("files").select("file").collect()
    )
    assert len(old_files) - result.n_rewritten_files == len(retained_files) >= 6
    assert old_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_heavily_duplicated_row_is_balanced_across_shards(spark, tmp_path):
    rows = ROWS[:200] + [(7, "the same row")] * 5000
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.write(make_corpus(spark, rows), lit(0))
    corpus.reshard(corpus.even_capacities(5))
    read_and_validate_shards(corpus, rows)
    assert corpus.sizes() == pytest.approx(corpus.even_capacities(5), rel=0.02)


def test_migrates_edge_case_rows_from_removed_shards(spark, tmp_path):
    corpus = ShardedCorpus(spark, str(tmp_path / "a folder"))
    corpus.write(make_edge_case_corpus(spark), pmod("doc_id", 4))
    corpus.reshard(corpus.even_capacities(2))
    actual_rows = read_and_validate_shards(corpus, EDGE_CASE_ROWS)
    assert {(row.shard, row.block) for row in actual_rows} == {
        (0, "own block"),
        (1, "own block"),
    }


def test_handles_empty_corpus(spark, tmp_path):
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.write(make_corpus(spark, []), lit(0))
    assert corpus.reshard(corpus.even_capacities(8)) == ([], 0, 0)
    read_and_validate_shards(corpus, [])

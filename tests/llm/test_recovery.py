"""Test that corpus jobs return the same rows after executor loss."""

import numpy as np
import pytest

from tests.support.results import assert_same_rows, collect_rows
from tests.support.stops import simulate_executor_loss
from tillhouse.llm import queries
from tillhouse.llm.arrays import mix
from tillhouse.llm.packets import PACKET_SCHEMA, Exchange


@pytest.mark.parametrize(
    "job",
    [
        queries.suffix_tree_scores,
        queries.token_plane_files,
        queries.best_fit_shards,
        queries.low_discrepancy_mix,
        queries.dart_minhash_classes,
        queries.noisy_or_toxicity,
        queries.top_inner_products,
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark, sample_folder, never_broadcast, job
):
    result = job(spark, sample_folder)
    expected = result.collect()
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    ), "nothing may live on executors alone"
    simulate_executor_loss(spark)
    assert_same_rows(result.collect(), expected)


def test_relay_routing_is_independent_of_block_size(spark, never_broadcast):
    exchange = Exchange([np.uint64], shards=16, hash_of=mix, fan_out=4)

    def collect_relay_assignments(block_size):
        def send(batches):
            ids = np.concatenate([batch["id"].to_numpy() for batch in batches]).view(
                np.uint64
            )
            return (
                exchange.send([ids[offset : offset + block_size]])
                for offset in range(0, len(ids), block_size)
            )

        shuffled_df = exchange.deliver(
            spark.range(600, numPartitions=3).mapInArrow(send, PACKET_SCHEMA)
        )
        assert collect_rows(shuffled_df.select("address").distinct()) == [
            (shard,) for shard in range(16)
        ]
        return sorted(
            (entry_id, row["sender"][0].as_py())
            for row in shuffled_df.toArrow().to_batches(1)
            for entry_id in next(exchange.receive([row]))[0].tolist()
        )

    assert collect_relay_assignments(7) == collect_relay_assignments(200)

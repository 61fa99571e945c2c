"""Tests that physical plans scale to large inputs by minimizing scans and handling key skew."""

import re

import pytest

from farehouse.audits.deliveries import distance_drift
from farehouse.cleaning import spread
from farehouse.operators.frames import broadcast_if_small
from farehouse.operators.keys import assign_surrogate_keys
from farehouse.plans.star import Star
from farehouse.reports import business
from farehouse.sources.datasets import read_lookups, read_trips
from tests.comparing import get_executed_plan


@pytest.fixture(scope="module")
def strict(spark):
    """Return a session with automatic broadcast joins disabled and low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    session.conf.set("spark.sql.debug.maxToStringFields", "100")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    return session


@pytest.fixture(scope="module")
def star(strict, sample_dir):
    return Star.preview(
        read_trips(strict, sample_dir), read_lookups(strict, sample_dir)
    )


@pytest.mark.parametrize("name", sorted(set(business.REPORTS) - {"trip_details"}))
def test_reports_scan_trips_once_and_avoid_expensive_operators(star, name):
    plan = get_executed_plan(business.REPORTS[name](star))
    assert plan.count("trip_records") == 1
    assert not re.search("sha2|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize("job", [spread.monthly_fences, distance_drift])
def test_exact_distributions_scan_once_and_avoid_single_partition_shuffle(
    strict, sample_dir, job
):
    plan = get_executed_plan(job(read_trips(strict, sample_dir)))
    assert plan.count("trip_records") == 1
    assert "SinglePartition" not in plan


def test_surrogate_key_assignment_avoids_single_partition_shuffle(strict):
    plan = get_executed_plan(assign_surrogate_keys(strict.range(1000), ["id"], "sk"))
    assert "SinglePartition" not in plan


def test_join_broadcasts_below_size_limit_and_uses_skew_join_above_it(strict):
    facts_df = strict.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS id", "hash(id) AS n"
    )
    labels_df = strict.range(1000).selectExpr(
        "id", "repeat('x', int(id % 200)) AS label"
    )

    def get_join_plan(max_bytes):
        joined_df = facts_df.join(
            broadcast_if_small(labels_df, max_bytes), "id", "left"
        )
        return get_executed_plan(joined_df.selectExpr("sum(n)", "sum(length(label))"))

    assert "BroadcastHashJoin" in get_join_plan(200_000)
    assert "SortMergeJoin(skew=true)" in get_join_plan(100_000)

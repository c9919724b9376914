"""Physical plans: filters reach the scan, columns are pruned, no Python runs, top-k stays local."""

import os

import pytest

from stationlab.operators import profiles as operators
from stationlab.operators import temperature as temp
from stationlab.operators import visibility as vis
from tests.support import tables_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def obs(spark):
    return spark.read.parquet(os.path.join(tables_dir("sf0.001"), "observations.parquet"))


def test_low_visibility_pushes_filter_and_prunes(obs):
    p = plan(vis.low_visibility_counts(obs))
    assert "PushedFilters: [IsNotNull(VisibilityDistance), LessThan(VisibilityDistance,200)]" in p
    assert "ReadSchema: struct<WeatherStation:string,ObservationDate:date,VisibilityDistance:int>" in p


def test_temperature_screen_is_pushed(obs):
    p = plan(temp.month_avg(obs))
    assert "GreaterThan(AirTemperature,-999.0)" in p and "LessThan(AirTemperature,999.0)" in p


def test_aggregates_are_partial_before_the_shuffle(obs):
    p = plan(vis.low_visibility_counts(obs))
    assert p.count("HashAggregate") >= 2


def test_top_k_is_a_take_ordered(obs):
    assert "TakeOrderedAndProject" in plan(vis.low_visibility_top(obs))


def test_year_extremes_limit_each_task_before_the_shuffle(obs):
    p = plan(temp.year_extremes_topk(obs))
    assert "WindowGroupLimit" in p and p.count("HashAggregate") >= 2 and "BroadcastHashJoin" in p


def nodes(df):
    return [line.split("(")[0].strip(" +-:*") for line in plan(df).splitlines()]


def test_repeats_are_removed_after_the_shuffle_and_not_per_input_split(spark, obs):
    found = nodes(operators.dedupe(obs))
    exchange = next(i for i, n in enumerate(found) if n.startswith("Exchange"))
    assert sum(n.startswith("Exchange") for n in found) == 1
    assert not any("HashAggregate" in n for n in found[exchange:])

"""Physical plan shapes the jobs rely on at scale."""

from __future__ import annotations

import pytest

from freightlens.plans import accuracy, lanes, reports, warehouse


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_training_view_prunes_pushes_and_broadcasts_only_region_lanes(spark, sf001, capsys):
    text = plan_text(lanes.training_view(spark, sf001), capsys)
    assert "PushedFilters: [In(lane_name, [Asia-Asia" in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "vessel_name" not in text and "loaded_at" not in text


def test_latest_snapshot_limits_before_the_shuffle(spark, sf001, capsys):
    text = plan_text(lanes.lane_latest_snapshot(spark, sf001), capsys)
    assert text.count("WindowGroupLimit") >= 2


def test_first_errors_limit_before_the_shuffle(spark, sf001, capsys):
    text = plan_text(warehouse.quality_first_errors(spark, sf001), capsys)
    assert text.count("WindowGroupLimit") >= 2


def trip_fact_rows(spark, data_dir):
    from freightlens.operators.trips import trip_fact
    from freightlens.sources import tables

    return trip_fact(tables.staging(spark, data_dir))


@pytest.mark.parametrize("query", [trip_fact_rows, reports.monthly_volume, reports.calendar_features])
def test_line_dedupe_is_hash_based(spark, sf001, capsys, query):
    text = plan_text(query(spark, sf001), capsys)
    assert "HashAggregate" in text and "SortAggregate" not in text


@pytest.mark.parametrize("query", [lanes.asof_lane_risk, accuracy.overall_accuracy, accuracy.kpi_summary, reports.feature_correlation])
def test_no_nested_loop_or_cartesian_joins(spark, sf001, capsys, query):
    text = plan_text(query(spark, sf001), capsys)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text

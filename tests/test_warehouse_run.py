"""The whole warehouse run: the order of its stages, a stage that fails, and a rerun."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import refresh


@pytest.fixture
def calls(spark, monkeypatch):
    """The stages replaced by ones that only note their names and publish a few made-up objects."""
    seen: list[str] = []

    def noted(stage: str, objects: int):
        def run(*_args, **_kwargs):
            seen.append(stage)
            return spark.range(objects)

        return run

    monkeypatch.setattr(refresh.files, "manifest_check", noted("files", 0))
    monkeypatch.setattr(refresh.bronze_source, "bronze_load", noted("bronze", 12))
    monkeypatch.setattr(refresh, "silver_refresh", noted("silver", 12))
    monkeypatch.setattr(refresh, "gold_refresh", noted("gold", 6))
    monkeypatch.setattr(refresh, "publish_analytics_views", noted("views", 16))
    return seen


def test_stages_run_in_order(spark, calls):
    report = [tuple(r) for r in refresh.warehouse_refresh(spark, "unused").collect()]
    assert calls == ["files", "bronze", "silver", "gold", "views"]
    assert report == [(s, "succeeded", n) for s, n in zip(calls, (0, 12, 12, 6, 16))]


def test_a_failing_stage_stops_the_run_and_a_rerun_starts_over(spark, calls, monkeypatch):
    working = refresh.silver_refresh

    def failing(*_args, **_kwargs):
        raise ValueError("two checks fail")

    monkeypatch.setattr(refresh, "silver_refresh", failing)
    with pytest.raises(refresh.StageFailedError, match="silver.*two checks fail") as stopped:
        refresh.warehouse_refresh(spark, "unused")
    assert calls == ["files", "bronze"]
    assert stopped.value.stage == "silver"
    assert stopped.value.statuses == [("files", "succeeded", 0), ("bronze", "succeeded", 12), ("silver", "failed", 0), ("gold", "skipped", 0), ("views", "skipped", 0)]
    monkeypatch.setattr(refresh, "silver_refresh", working)
    calls.clear()
    refresh.warehouse_refresh(spark, "unused")
    assert calls == ["files", "bronze", "silver", "gold", "views"]


def test_reports_are_not_run_to_count_what_was_published(spark, calls, monkeypatch):
    report = spark.range(1).where(F.raise_error(F.concat(F.lit("report "), "id")).isNull())
    monkeypatch.setattr(refresh.bronze_source, "bronze_load", lambda *_args, **_kwargs: report)
    for stage in ("silver_refresh", "gold_refresh", "publish_analytics_views"):
        monkeypatch.setattr(refresh, stage, lambda *_args, **_kwargs: report)
    published = {r.stage: r.objects_published for r in refresh.warehouse_refresh(spark, "unused").collect()}
    assert published == {"files": 0, "bronze": 12, "silver": 12, "gold": 6, "views": 16}

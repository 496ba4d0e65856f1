"""Physical plan shape of the main jobs: JVM-only expressions, pruned scans, few shuffles."""

from __future__ import annotations

import re

import pytest

from quotestream.plans import averages, ingest, market, messages, streams, warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    averages.avg_by_asset,
    averages.avg_by_asset_history,
    averages.tick_cast_rejects,
    ingest.normalize_quotes,
    ingest.poll_counts,
    messages.relay_events,
    messages.compact_averages_topic,
    messages.feed_report,
    market.latest_snapshot,
    market.hourly_series,
    market.page_quotes,
    streams.averages_changelog,
    warehouse.repeated_quotes,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "Python" not in text and "ArrowEval" not in text


def unbounded_single_partition_exchanges(text: str) -> list[str]:
    """Single-partition exchanges, except the one gathering per-partition totals (one row per partition)."""
    lines = text.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "keys=[_part" not in child:
                found.append(line)
    return found


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_rows_funnelled_into_one_partition(spark, sf0001, job):
    assert unbounded_single_partition_exchanges(plan_text(job(spark, sf0001))) == []


def test_flagship_shuffles_once_and_prunes_columns(spark, sf0001):
    text = plan_text(averages.avg_by_asset(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    names = {c.split("#")[0] for c in scanned.split(",")}
    assert names == {"cryptocurrency_id", "price", "market_cap", "market_cap_rank", "total_volume", "high_24h",
                     "low_24h", "price_change_percentage_24h", "market_cap_change_percentage_24h"}
    assert "partial_sum" in text and "partial_count" in text


@pytest.mark.parametrize("job", [ingest.poll_counts, ingest.daily_poll_summary])
def test_poll_bodies_are_read_once(spark, sf0001, job):
    assert plan_text(job(spark, sf0001)).count("FileScan") == 1


def test_incremental_export_pushes_its_id_filter_to_the_scan(spark, sf0001):
    history = spark.read.parquet(f"{sf0001}/price_history.parquet")
    text = plan_text(warehouse.history_as_ticks(history, after_id=100))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,100)]" in text

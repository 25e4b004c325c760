"""Physical plans: pruned scans, no Python in batch jobs, no single-task stages."""

import os

import pytest

from tagpulse.plans import devices, trends

BATCH_JOBS = [(m, n) for m in (trends, devices) for n in dir(m)
              if callable(getattr(m, n)) and not n.startswith("_")
              and getattr(getattr(m, n), "__module__", "") == m.__name__]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unbounded_single_partition(plan: str) -> list[str]:
    """Single-partition exchanges not fed by a map-side partial aggregate (a global aggregate
    over partial results moves one row per task, which is fine at any size)."""
    lines = plan.splitlines()
    return [line for i, line in enumerate(lines) if "Exchange SinglePartition" in line
            and not (i + 1 < len(lines) and "HashAggregate(keys=[]" in lines[i + 1]
                     and "partial_" in lines[i + 1])]


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_batch_plan_is_jvm_only_and_parallel(spark, data_dir, module, name):
    df = getattr(module, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan
    assert not unbounded_single_partition(plan), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_flagship_scan_reads_two_columns(spark, data_dir):
    plan = plan_text(trends.top_tags(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<ts:timestamp,text:string>" in plan
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(text)]" in plan


def test_lookups_need_no_join(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (devices.route_commands(spark, root), devices.decode_telemetry(spark, root)):
        plan = plan_text(df)
        assert "Join" not in plan


def test_per_window_results_are_reduced_before_shuffling_by_window(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (trends.top_tags(spark, root), trends.top_tags_k10(spark, root)):
        lines = plan_text(df).splitlines()
        by_window = [i for i, line in enumerate(lines)
                     if "Exchange hashpartitioning(e#" in line and "tag#" not in line]
        assert by_window, "\n".join(lines)
        for i in by_window:
            below = lines[i + 1]
            assert "partial_" in below or "WindowGroupLimit" in below or "Sort" in below, "\n".join(lines)


ORDERED_DEVICE_JOBS = ["low_volume_alerts", "robot_link_spans", "sensor_state_changes", "device_timeline",
                       "idle_sessions", "idle_alerts", "device_session_summary", "active_connections",
                       "peak_connections", "command_latency", "command_delivery_audit", "connection_timeout_audit"]


@pytest.mark.parametrize("name", ORDERED_DEVICE_JOBS)
def test_no_window_sorts_a_whole_device(spark, data_dir, name):
    """Windows over log rows are partitioned by device and time bucket; a window partitioned by
    device alone may only run over one summary row per bucket (ordered by the bucket)."""
    import re
    plan = plan_text(getattr(devices, name)(spark, os.path.join(data_dir, "sf0.001")))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert specs, plan
    for spec in specs:
        keys = [k.strip() for k in spec.split(",")]
        if keys[0].startswith("device_id#") and not keys[1].startswith("_bucket#"):
            raise AssertionError(f"window over a whole device: {spec}")
        if keys[0].startswith("device_id#") and " ASC" in keys[1]:
            assert keys[1].startswith("_bucket#"), spec


#: Jobs that look ahead in a device's log, and how often each may read its tables.
LOOKING_AHEAD = {"connection_timeout_audit": 7, "command_latency": 2, "device_incidents": 2, "idle_alerts": 1}


@pytest.mark.parametrize("name", LOOKING_AHEAD)
def test_looking_ahead_takes_one_pass_and_few_reads(spark, data_dir, name):
    """A frame that ends at the last row is computed anew for every row, so its time grows with the square of a log."""
    plan = plan_text(getattr(devices, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "unboundedfollowing" not in plan.lower(), plan
    assert plan.count("FileScan") <= LOOKING_AHEAD[name], plan


def test_command_latency_decodes_and_shuffles_the_log_once(spark, data_dir):
    latency = devices.command_latency(spark, os.path.join(data_dir, "sf0.001"))
    assert latency.collect()
    assert "ReusedExchange" in plan_text(latency)

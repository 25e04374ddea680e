"""Physical plan checks: batch jobs stay in the JVM, never gather a whole
table into one partition, rank with a bounded top-k, and push filters and
projections into the parquet scan."""

import inspect

import pytest

from streamwise.plans import feeds, market, retail

SKIP = {"purchases", "trades", "masked_purchases", "click_events", "write_by_customer", "purchase_landing_merge"}


def batch_jobs():
    out = []
    for module in (market, retail, feeds):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_")) or name in SKIP:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]):
                out.append((f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn))
    return out


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", batch_jobs(), ids=[n for n, _ in batch_jobs()])
def test_batch_plan_has_no_python_and_no_single_partition(spark, odd_dir, name, job):
    plan = executed_plan(job(spark, odd_dir))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, f"{name}: {marker}"
    assert "SinglePartition" not in plan, name


def test_top_k_is_a_window_group_limit(spark, odd_dir):
    assert "WindowGroupLimit" in executed_plan(market.top_symbols_by_industry(spark, odd_dir))


def test_scans_read_only_needed_columns(spark, odd_dir):
    plan = executed_plan(market.share_volume_by_symbol(spark, odd_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    cols = scan.split("[", 1)[1].split("]", 1)[0]
    assert "customer_id" not in cols and "share_price" not in cols and "symbol" in cols
    assert "PushedFilters: [IsNotNull(symbol)]" in plan


def test_point_lookup_pushes_keys_into_the_scan(spark, odd_dir):
    plan = executed_plan(market.snapshot_key_lookup(spark, odd_dir))
    assert "PushedFilters: [In(symbol" in plan

"""Physical plan shapes that matter at scale."""

import contextlib
import io
import re

from oleaje import jobs
from oleaje.plans import waves
from oleaje.tables import Tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_link_discovery_runs_without_python_and_without_shuffle(spark, sf001):
    for job in (jobs.best_link, jobs.best_link_stata, jobs.debug_scores, jobs.scan_text_links, jobs.extract_links):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
        assert "Exchange" not in plan, job.__name__


def test_person_scan_reads_only_needed_columns_and_pushes_wave_filter(spark, sf001):
    records = waves.load_waves(Tables(spark, sf001), [1990, 2006], columns=["income"]).records
    plan = _plan(records)
    assert "ReadSchema: struct<record_id:bigint,wave:int,income:double>" in plan
    assert "PushedFilters: [In(wave, [1990,2006])]" in plan or "In(wave" in plan


def test_grouped_work_aggregates_before_shuffling(spark, sf001):
    plan = _plan(jobs.region_wave_summary(spark, sf001))
    assert "partial_count" in plan and "partial_avg" in plan
    assert "ReadSchema: struct<record_id:bigint,wave:int,region:int,income:double>" in plan
    member_plan = _plan(jobs.best_member(spark, sf001))
    assert "partial_max" in member_plan


def test_one_archive_or_batch_spreads_over_tasks(spark, sf001):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job, key in ((jobs.best_member, "payload_id"), (jobs.best_member_stata, "payload_id"), (jobs.batch_report, "batch_id")):
            plan = re.sub(r"#\d+L?", "", _plan(job(spark, sf001)))
            joins = [x for x in plan.splitlines() if "SortMergeJoin" in x]
            assert any(f"[{key}, _part], [{key}, _part]" in x for x in joins), plan
            # The final grouping shuffles rows that were combined in the tasks of the join.
            assert plan.index(f"hashpartitioning({key}, 8)") < plan.index("_part]"), plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_scoring_is_one_expression_not_a_join(spark, sf001):
    plan = _plan(jobs.score_candidates(spark, sf001))
    assert "Join" not in plan and "Exchange" not in plan

"""Spool-folder streams: each file once across restarts, lines unchanged, sink files rolled by count."""

import glob
import os
import tempfile

from quarry.streaming.incidents import collect_errors, error_incidents, read_errors
from quarry.streaming.spool import ingest_spool_directory, log_spool_lines


def _drop(folder, name, lines):
    # Made-up log lines for the test, including a blank and a whitespace-only line.
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_ingest_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    src, dst, chk = f"{root}/spool", f"{root}/sink", f"{root}/chk"
    first = [f"2019-03-01T00:00:{i:02d}Z\tINFO\tsearch\tuser={i}\tmsg {i}" for i in range(7)] + ["", "   "]
    _drop(src, "a.log", first)
    ingest_spool_directory(spark, src, dst, chk, max_records_per_file=3)
    second = ["zoë ✓ line", "x"]
    _drop(src, "a.log.retry", second)
    ingest_spool_directory(spark, src, dst, chk, max_records_per_file=3)
    ingest_spool_directory(spark, src, dst, chk, max_records_per_file=3)
    got = sorted(r.value for r in spark.read.text(dst).collect())
    assert got == sorted(first + second)
    part_files = [f for f in glob.glob(f"{dst}/part-*") if os.path.getsize(f) > 0]
    assert len(part_files) >= 4


def test_line_log_numbers_lines_once(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    src = f"{root}/spool"
    _drop(src, "b.log", ["one", "", "three"])
    log_spool_lines(spark, src, f"{root}/log", f"{root}/chk")
    _drop(src, "c.log", ["only"])
    log_spool_lines(spark, src, f"{root}/log", f"{root}/chk")
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{root}/log").select("spool_file", "line_no", "line").collect())
    assert rows == [("b.log", 1, "one"), ("b.log", 2, ""), ("b.log", 3, "three"), ("c.log", 1, "only")]


def test_one_file_is_numbered_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    src = f"{root}/spool"
    files = {name: [f"{name} ✓ line {i} " + "x" * (i * 7 % 300) for i in range(count)] for name, count in (("d.log", 900), ("e.log", 1), ("f.log", 300))}
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for names in (["d.log"], ["e.log", "f.log"], []):  # the stream stops and starts again
            for name in names:
                _drop(src, name, files[name])
            log_spool_lines(spark, src, f"{root}/log", f"{root}/chk")
        assert spark.read.text(f"{src}/d.log").rdd.getNumPartitions() > 20
    finally:
        for key in settings:
            spark.conf.unset(key)
    rows = spark.read.parquet(f"{root}/log").select("spool_file", "line_no", "line").collect()
    assert sorted(map(tuple, rows)) == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def test_errors_become_incidents_in_any_order_of_arrival(spark):
    def line(service, minute, user, level="ERROR"):
        return f"2019-03-01T{minute // 60:02d}:{minute % 60:02d}:00Z\t{level}\t{service}\tuser={user}\tmade up"

    files = {"a.log": [line("web", 10, 1), line("web", 70, 2), line("web", 70, 2), line("web", 20, 3, "INFO"), "no fields"],
             "b.log": [line("web", 131, 1), line("db", 5, 1), line("web", 300, 7)],
             "a.log.retry": [line("web", 10, 1), line("web", 71, 1)]}
    results = []
    for order in (list(files), list(files)[::-1]):
        root = tempfile.mkdtemp(prefix="quarry-stream-")
        for name in order:
            _drop(f"{root}/spool", name, files[name])
            for _ in range(2):  # the second run finds nothing new
                collect_errors(spark, f"{root}/spool", f"{root}/errors", f"{root}/chk", buckets=2)
        results.append(sorted((r.service, r.started_at.minute + 60 * r.started_at.hour, r.n_errors, r.n_users, r.n_files)
                              for r in error_incidents(read_errors(spark, f"{root}/errors")).collect()))
    assert results[0] == results[1] == [("db", 5, 1, 1, 1), ("web", 10, 4, 2, 2), ("web", 300, 1, 1, 1)]


def _last_stage(spark, group):
    context = spark.sparkContext
    context.setJobGroup(group, "")
    context.parallelize([0], 1).count()
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    return max(s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds)


def test_many_small_spool_files_need_few_tasks(spark, tmp_path):
    (tmp_path / "spool").mkdir()
    for i in range(120):
        (tmp_path / "spool" / f"{i}.log").write_text(f"2019-03-01T10:00:00Z\tERROR\tsearch\tuser={i}\tmade up for this test\n")
    first = _last_stage(spark, "before many files")
    collect_errors(spark, str(tmp_path / "spool"), str(tmp_path / "errors"), str(tmp_path / "checkpoint"))
    last = _last_stage(spark, "after many files")
    stages = [spark.sparkContext.statusTracker().getStageInfo(i) for i in range(first + 1, last)]
    assert max(s.numTasks for s in stages if s) < 60
    assert read_errors(spark, str(tmp_path / "errors")).count() == 120

"""Tables that are rewritten by partition: compaction, merges, late rows and jobs that stop half-way. All rows are made up."""

import datetime as dt

import pytest

from tests.test_restarts import land, reading
from thermohub.plans import streams
from thermohub.sources import partitions, sinks
from thermohub.streaming import jobs

BY = ["day"]


def rows(spark, values):
    return spark.createDataFrame(values, "day int, id int")


def stored(spark, path):
    return sorted((r.day, r.id) for r in spark.read.parquet(path).collect())


def ids(df):
    return sorted(r.message_id for r in df.collect())


def test_replace_leaves_other_partitions_and_empties_the_scope(spark, tmp_path):
    path = str(tmp_path / "t")
    partitions.replace(rows(spark, [(1, 1), (2, 2), (3, 3)]), path, BY)
    partitions.replace(rows(spark, [(1, 9), (1, 9)]), path, BY, scope=rows(spark, [(1, 0), (2, 0)]))
    assert stored(spark, path) == [(1, 9), (1, 9), (3, 3)]


def test_a_replacement_cut_off_half_way_is_finished(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    partitions.replace(rows(spark, [(1, 1), (2, 2)]), path, BY)
    with monkeypatch.context() as stop:
        stop.setattr(partitions, "_apply", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            partitions.replace(rows(spark, [(2, 5)]), path, BY)
    for _ in range(2):
        partitions.finish_interrupted(spark, path)
        assert stored(spark, path) == [(1, 1), (2, 5)]


def test_a_batch_written_before_the_stop_is_not_written_twice(spark, tmp_path, monkeypatch):
    source, table, ckpt = (str(tmp_path / name) for name in ("hub_messages.parquet", "t", "ck"))
    land(spark, tmp_path, [reading(1, 4), reading(2, 5)])
    write = sinks.by_partition
    with monkeypatch.context() as stop:
        # the batch reaches the table, but the stream stops before it is noted as done
        def once(df, by):
            write(df, by).write.mode("append").partitionBy(*by).parquet(table)
            raise RuntimeError("stopped")

        stop.setattr(sinks, "by_partition", once)
        with pytest.raises(Exception, match="stopped"):
            sinks.run_to_end(jobs.ingest_curated(spark, source, table, ckpt))
    assert ids(streams.curated_table(spark, table)) == [1, 2]
    for _ in range(2):
        sinks.run_to_end(jobs.ingest_curated(spark, source, table, ckpt))
        assert ids(streams.curated_table(spark, table)) == [1, 2]


def test_compaction_between_two_runs_of_the_ingest(spark, tmp_path):
    source, table, ckpt = (str(tmp_path / name) for name in ("hub_messages.parquet", "t", "ck"))
    ingest = lambda: sinks.run_to_end(jobs.ingest_curated(spark, source, table, ckpt, max_files_per_trigger=1))
    for i in range(3):
        land(spark, tmp_path, [reading(i, 4), reading(i, 4)] + [reading(10, 5)] * (i == 0))
    ingest()
    counts = lambda: sorted((r.date_enqueued.day, r.n_rows, r.n_files_before, r.n_files_after) for r in streams.curated_table_compaction(spark, table).collect())
    assert counts() == [(4, 6, 3, 1), (5, 1, 1, 1)]
    assert counts() == [(4, 6, 1, 1), (5, 1, 1, 1)]
    land(spark, tmp_path, [reading(11, 4)])
    ingest()
    assert ids(spark.read.parquet(table)) == [0, 0, 1, 1, 2, 2, 10, 11]


def test_late_readings_correct_the_row_of_their_window(spark, tmp_path):
    run = lambda: streams.stream_window_averages(spark, str(tmp_path), work_dir=str(tmp_path / "work"))
    land(spark, tmp_path, [reading(1, 4), reading(2, 5)])
    assert run().count() == 2
    land(spark, tmp_path, [reading(3, 4), reading(3, 4), reading(4, 4, 1)])
    run()
    table = spark.read.parquet(str(tmp_path / "work" / "windows"))
    assert sorted((r.window_start.day, r.window_start.hour, r.n_readings) for r in table.collect()) == [(4, 0, 2), (4, 1, 1), (5, 0, 1)]


def test_an_older_table_is_merged_once(spark, tmp_path):
    older, table = str(tmp_path / "older"), str(tmp_path / "t")
    early, late = tmp_path / "early", tmp_path / "late"
    land(spark, early, [reading(1, 4), reading(2, 5, 1), reading(2, 5, 1), reading(3, 5, 2), reading(4, 6)])
    half_past = reading(3, 5, 1)
    half_past = (*half_past[:3], half_past[3] + dt.timedelta(minutes=30), *half_past[4:])
    land(spark, late, [half_past, reading(3, 5, 2), reading(4, 6)])
    sinks.run_to_end(jobs.ingest_curated(spark, f"{early}/hub_messages.parquet", older, f"{older}-ck", with_message_id=False))
    assert spark.read.parquet(older).columns[:3] == ["Enqueued_Time", "Device_ID", "Temperature"]
    sinks.run_to_end(jobs.ingest_curated(spark, f"{late}/hub_messages.parquet", table, f"{table}-ck"))
    for _ in range(2):
        merged = streams.older_table_merge(spark, older, table)
        assert sorted(((r.message_id or 0), r.enqueued_time.day, r.enqueued_time.hour) for r in merged.collect()) == [
            (0, 4, 0), (0, 5, 1), (0, 5, 1), (3, 5, 1), (3, 5, 2), (4, 6, 0),
        ]
    assert streams.older_table_merge(spark, older, str(tmp_path / "new")).count() == 5


def test_repair_between_two_runs_of_the_ingest(spark, tmp_path):
    source, table, ckpt = (str(tmp_path / name) for name in ("hub_messages.parquet", "t", "ck"))
    ingest = lambda: sinks.run_to_end(jobs.ingest_curated(spark, source, table, ckpt))
    land(spark, tmp_path, [reading(1, 4), reading(1, 4), reading(2, 5), reading(3, 6)])
    ingest()
    # one copy is lost, an hour is gone, and another has a row that no message explains
    kept = spark.read.parquet(table).where("message_id != 2").dropDuplicates(["message_id"])
    other = kept.where("message_id = 3").selectExpr("* except (hour_enqueued, enqueued_time)", "7 as hour_enqueued", "enqueued_time + interval 7 hours as enqueued_time")
    partitions.replace(kept.unionByName(other), table, sinks.CURATED_PARTITIONS, scope=spark.read.parquet(table))
    repair = lambda: sorted(tuple(r) for r in streams.curated_table_repair(spark, spark.read.parquet(source), table).collect())
    assert [(day.day, hour, missing, extra) for day, hour, missing, extra in repair()] == [(4, 0, 1, 0), (5, 0, 1, 0), (6, 7, 0, 1)]
    assert repair() == []
    land(spark, tmp_path, [reading(4, 6)])
    ingest()
    assert ids(spark.read.parquet(table)) == [1, 1, 2, 3, 4]


def test_rewritten_rows_are_shuffled_once(spark):
    """The number of files per partition is a small table, so it goes to the rows, not the rows to it."""
    rows, key = spark.range(1000).selectExpr("id", "id % 7 AS hour"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        dealt = partitions._dealt_out(rows, ["hour"], 10.0, 1000)
        plan = dealt._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(dealt.collect()) == sorted(rows.collect())
    finally:
        spark.conf.set(key, before)

"""Streams: per-batch counts, marker lines, restarts and stored offsets."""

import datetime
import os
import random

import pytest

from tidepool.streaming import files, receiver
from tidepool.streaming.sources import TOPIC_RECORD_SCHEMA

ONCE = {"availableNow": True}
T0 = datetime.datetime(2026, 3, 1, 0, 0, 0, tzinfo=datetime.timezone.utc)


def finish(query):
    assert query.awaitTermination(300)
    assert query.exception() is None


def put_file(folder, name, lines, when):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (when.timestamp(), when.timestamp()))


def counts(df):
    return {(r.batch_start.replace(tzinfo=None), r.word): r["count"] for r in df.collect()}


def test_counts_reset_per_batch_and_restart_reads_new_files_only(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, n) for n in ("in", "out", "ckpt"))
    put_file(src, "d1/a.txt", ["a a b"], T0)
    finish(files.start_file_stream_word_count(spark, src, out, ckpt, trigger=ONCE, max_files_per_trigger=1))
    put_file(src, "d2/b.txt", ["a c"], T0 + datetime.timedelta(seconds=3))
    finish(files.start_file_stream_word_count(spark, src, out, ckpt, trigger=ONCE, max_files_per_trigger=1))
    base = T0.replace(tzinfo=None)
    later = base + datetime.timedelta(seconds=3)
    assert counts(files.word_counts(spark, out)) == {(base, "a"): 2, (base, "b"): 1, (later, "a"): 1, (later, "c"): 1}


def test_since_skips_older_files(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, n) for n in ("in", "out", "ckpt"))
    put_file(src, "old.txt", ["old"], T0)
    put_file(src, "new.txt", ["new"], T0 + datetime.timedelta(hours=1))
    finish(files.start_file_stream_word_count(spark, src, out, ckpt, since="2026-03-01 00:30:00", trigger=ONCE))
    assert {w for (_, w) in counts(files.word_counts(spark, out))} == {"new"}


def test_file_landing_is_exactly_once_across_restarts(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, n) for n in ("in", "out", "ckpt"))
    put_file(src, "x/1.txt", ["one", "", "one"], T0)
    finish(files.start_file_landing(spark, src, out, ckpt, ONCE))
    finish(files.start_file_landing(spark, src, out, ckpt, ONCE))
    put_file(src, "x/2.txt", ["two"], T0 + datetime.timedelta(seconds=1))
    finish(files.start_file_landing(spark, src, out, ckpt, ONCE))
    got = sorted((r.file_name, r.value) for r in files.landed_lines(spark, out).collect())
    assert got == [("x/1.txt", ""), ("x/1.txt", "one"), ("x/1.txt", "one"), ("x/2.txt", "two")]


def records(spark, rows):
    # Made-up topic records: (topic, partition, offset, value text, seconds after T0).
    data = [(None, v.encode(), t, p, o, T0 + datetime.timedelta(seconds=s), 0) for t, p, o, v, s in rows]
    return spark.createDataFrame(data, TOPIC_RECORD_SCHEMA)


def empty_commit_log(spark, path):
    spark.createDataFrame([], "group_id string, topic string, partition int, until_offset long, commit_time timestamp"
                          ).write.parquet(path)


def test_second_checkpoint_cannot_overwrite_an_output(spark, workdir):
    src, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    put_file(src, "a.txt", ["x y x"], T0)
    finish(files.start_file_stream_word_count(spark, src, out, os.path.join(workdir, "c1"), trigger=ONCE))
    with pytest.raises(ValueError, match="holds batches"):
        files.start_file_stream_word_count(spark, src, out, os.path.join(workdir, "c2"), trigger=ONCE)
    assert {w: c for (_, w), c in counts(files.word_counts(spark, out)).items()} == {"x": 2, "y": 1}


def test_line_log_without_statistics_is_read_in_full(workdir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    pq.write_table(pa.table({"seq": [0, 1, 2], "arrival": [T0] * 3, "value": ["a", "b", "c"]}),
                   os.path.join(workdir, "lines.parquet"), write_statistics=False)
    assert receiver.LineLogReader({"path": workdir}).latestOffset() == {"seq": 3}


def test_files_of_a_batch_are_looked_up_by_few_tasks(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, x) for x in ("in", "out", "ckpt"))
    os.makedirs(src)
    for i in range(200):
        with open(os.path.join(src, f"{i}.txt"), "w") as f:
            f.write(f"line {i}\n")
    tracker = spark.sparkContext.statusTracker()
    query = files.start_file_landing(spark, src, out, ckpt, ONCE)
    finish(query)
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) <= 4 * spark.sparkContext.defaultParallelism
    assert files.landed_lines(spark, out).count() == 200

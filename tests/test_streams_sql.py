"""Stream jobs over the sf0.01 tables return the rows their expected-result SQL states."""

import os

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same_rows, data_dir
from tidepool.operators.values import with_positions
from tidepool.sources.tables import read_table
from tidepool.streaming import files

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tidepool", "streaming")
ONCE = {"availableNow": True}
SCALE = "sf0.01"


def expected(name):
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def finish(query):
    assert query.awaitTermination(600)
    assert query.exception() is None


@pytest.fixture(scope="module")
def text_files(tmp_path_factory):
    """The text_lines table written out as files with their modification times."""
    root = str(tmp_path_factory.mktemp("text_input"))
    by_file = {}
    for row in pq.read_table(f"{data_dir(SCALE)}/text_lines.parquet").to_pylist():
        by_file.setdefault(row["file_name"], {"time": row["modified_time"], "lines": {}})["lines"][row["line_no"]] = row["value"]
    for name, info in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(info["lines"][n] + "\n" for n in sorted(info["lines"])))
        os.utime(path, (info["time"].timestamp(), info["time"].timestamp()))
    return root


@pytest.fixture(scope="module")
def topic_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("topics") / "records")
    read_table(spark, data_dir(SCALE), "topic_records").repartition(4).write.parquet(path)
    return path


def test_file_stream_word_count(spark, text_files, workdir):
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    finish(files.start_file_stream_word_count(spark, text_files, out, ckpt, trigger=ONCE, max_files_per_trigger=40))
    assert_same_rows(files.word_counts(spark, out), expected("file_stream_word_count"), data_dir(SCALE))


def test_file_stream_to_parquet(spark, text_files, workdir):
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    finish(files.start_file_landing(spark, text_files, out, ckpt, ONCE, max_files_per_trigger=40))
    assert_same_rows(files.landed_lines(spark, out), expected("file_stream_to_parquet"), data_dir(SCALE))

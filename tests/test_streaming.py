import pytest
from pyspark.sql import functions as F

from keyline.operators import aggregates as agg
from keyline.operators import joins
from keyline.operators.parsing import parse_edges, parse_traffic
from keyline.streaming import running
from keyline.streaming.incremental import TotalsTable

from .conftest import lines_df, rows


def _land(spark, folder, lines):
    lines_df(spark, lines).coalesce(1).write.mode("append").parquet(folder)


def test_word_count_stream_resumes_without_double_counting(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    first = ["a\tb", "b", ""]
    second = ["b\tc", "\t\t", "a"]
    _land(spark, landing, first)
    result = running.RunningAggregate(table, ["word"])
    stream = running.read_stream(spark, landing, running.LINE_SCHEMA, files_per_batch=1)
    result.start(running.word_counts(stream), ckpt).awaitTermination()
    assert rows(result.read(spark)) == rows(agg.word_count(lines_df(spark, first)))
    assert result.compact(spark) >= 0
    assert rows(result.read(spark)) == rows(agg.word_count(lines_df(spark, first)))
    # Stop, more data lands, restart from the same checkpoint.
    _land(spark, landing, second)
    stream = running.read_stream(spark, landing, running.LINE_SCHEMA, files_per_batch=1)
    result.start(running.word_counts(stream), ckpt).awaitTermination()
    assert rows(result.read(spark)) == rows(agg.word_count(lines_df(spark, first + second)))


def test_distinct_and_counter_streams(spark, scratch):
    landing = f"{scratch}/in"
    _land(spark, landing, ["x", "hello", "x"])
    _land(spark, landing, ["othello", "x", ""])
    stream = running.read_stream(spark, landing, running.LINE_SCHEMA, files_per_batch=1)
    running.append_to(running.new_distinct_lines(stream), f"{scratch}/d", f"{scratch}/c1").awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/d").collect()) == ["", "hello", "othello", "x"]
    counter = running.RunningAggregate(f"{scratch}/t", [])
    stream = running.read_stream(spark, landing, running.LINE_SCHEMA, files_per_batch=1)
    counter.start(running.term_counter(stream), f"{scratch}/c2").awaitTermination()
    assert rows(counter.read(spark)) == [(2,)]


def test_grandparents_stream_joins_across_batches(spark, scratch):
    landing = f"{scratch}/in"
    batches = [["a m", "child parent"], ["m g", "x x"], ["m h", "b m"]]
    for batch in batches:
        _land(spark, landing, batch)
    a = running.read_stream(spark, landing, running.LINE_SCHEMA, files_per_batch=1)
    b = running.read_stream(spark, landing, running.LINE_SCHEMA, files_per_batch=1)
    running.append_to(running.two_hop_pairs(a, b), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    everything = lines_df(spark, [x for batch in batches for x in batch])
    expected = rows(joins.two_hop(parse_edges(everything, "whitespace")))
    assert rows(spark.read.parquet(f"{scratch}/out")) == expected


LOG = [("f1", "x\tp\tx\tx\tx\tx\t1\t2\t3\t4"), ("f1", "x\tq\tx\tx\tx\tx\t1\t1\t1\t1"),
       ("f2", "x\tp\tx\tx\tx\tx\t10\t20\t30\t40"), ("f3", "x\tq\tx\tx\tx\tx\t5\t5\t5\t5")]


def test_incremental_totals_merge_each_file_once(spark, scratch):
    log = spark.createDataFrame(LOG, "log_file string, line string")
    table = TotalsTable(spark, f"{scratch}/totals")
    assert table.merge(log.where(F.col("log_file") == "f2"))
    assert table.merge(log.where(F.col("log_file").isin("f1", "f2")))
    assert not table.merge(log.where(F.col("log_file") == "f1"))
    assert table.merge(log.where(F.col("log_file") == "f3"))
    expected = agg.sum_by_key(parse_traffic(log), "phone", ["t1", "t2", "t3", "t4"])
    assert rows(table.totals()) == rows(expected)
    before = table.version()
    bad = spark.createDataFrame([("f4", "x\tp\tx")], "log_file string, line string")
    with pytest.raises(Exception):
        table.merge(bad)
    assert table.version() == before and rows(table.totals()) == rows(expected)


def test_watch_tree_ingests_each_visible_file_once(spark, scratch):
    import os

    root, table, ckpt = f"{scratch}/tree", f"{scratch}/files", f"{scratch}/ckpt"
    waves = [{"a.txt": b"x\r\ny", "d/b.bin": b"\x1f\x8b\x00", "_tmp/c.txt": b"no"},
             {"d/e/f.txt": b"", ".crc": b"no", "g.txt": b"\n"}]
    expected = {}
    for wave in waves:
        for name, data in wave.items():
            os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
            with open(f"{root}/{name}", "wb") as f:
                f.write(data)
            # Spark's file stream source gives no row for a zero-length file.
            if not name.startswith(("_", ".")) and data:
                expected[name] = data
        stream = running.ingest_files(running.watch_tree(spark, root))
        running.append_to(stream, table, ckpt).awaitTermination()
    got = {r.path: (r.length, bytes(r.content)) for r in spark.read.parquet(table).collect()}
    assert got == {k: (len(v), v) for k, v in expected.items()}


def test_running_aggregate_of_empty_stream(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    result = running.RunningAggregate(f"{scratch}/t", ["word"])
    stream = running.read_stream(spark, f"{scratch}/in", running.LINE_SCHEMA)
    result.start(running.word_counts(stream), f"{scratch}/c").awaitTermination()
    assert result.read(spark).count() == 0


def test_tree_ingest_loads_each_file_once_with_empty_files(spark, scratch):
    import os

    from keyline.streaming.ingest import TreeIngest

    root = f"{scratch}/tree"
    waves = [{"a.txt": b"x\r\ny", "d/b [1].bin": b"\x1f\x8b\x00", "_tmp/c.txt": b"no", "e.txt": b""},
             {"d/e/f.txt": b"", ".crc": b"no", "g+h %20.txt": b"\n"}]
    ingest = TreeIngest(spark, root, f"{scratch}/table")
    expected = {}
    for wave in waves:
        for name, data in wave.items():
            os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
            with open(f"{root}/{name}", "wb") as f:
                f.write(data)
            if not name.startswith(("_", ".")):
                expected[name] = data
        assert ingest.run_once() == sum(1 for n in wave if not n.startswith(("_", ".")))
        assert ingest.run_once() == 0
    got = {r.path: (r.length, bytes(r.content)) for r in ingest.read().collect()}
    assert got == {k: (len(v), v) for k, v in expected.items()}


def test_commit_log_ignores_uncommitted_attempts(spark, scratch):
    from keyline.streaming.commits import CommitLog

    log = CommitLog(spark, f"{scratch}/log")
    assert log.committed() == {} and log.latest() is None
    failed = log.attempt(1)
    spark.range(3).write.parquet(failed)
    assert log.committed() == {}
    first, retry = log.attempt(1), log.attempt(1)
    for folder in (first, retry):
        spark.range(3).write.parquet(folder)
        log.commit(folder)
    second = log.attempt(2)
    spark.range(1).write.parquet(second)
    log.commit(second)
    entries = log.committed()
    name = entries[1].rsplit("/", 1)[-1]
    assert sorted(entries) == [1, 2] and name in (first.rsplit("/", 1)[-1], retry.rsplit("/", 1)[-1])
    assert log.latest()[0] == 2

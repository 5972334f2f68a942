import json

from keyline.__main__ import main

from .conftest import lines_df, read_parts


def test_word_count_command_with_counter(spark, scratch, capsys):
    src = f"{scratch}/in"
    lines_df(spark, ["hello\tb", "b", "othello"]).write.parquet(src)
    main(["word-count", src, f"{scratch}/out", "--input-format", "parquet", "--counter", "hello"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"Sensitive words": {"hello": 2}}
    assert "".join(read_parts(f"{scratch}/out")) == "b\t2\nhello\t1\nothello\t1\n"


def test_grandparents_command_tab_dialect(spark, scratch):
    src = f"{scratch}/in"
    lines_df(spark, ["a b\tm", "m\tz z", "child\tm"]).write.parquet(src)
    main(["grandparents", src, f"{scratch}/out", "--input-format", "parquet", "--dialect", "tab"])
    assert "".join(read_parts(f"{scratch}/out")) == "a b\tz z\n"


def test_stream_command_resumes(spark, scratch):
    import os

    os.makedirs(f"{scratch}/land")
    with open(f"{scratch}/land/a.txt", "w") as f:
        f.write("a\tb\nb\n")
    args = ["word-count-stream", f"{scratch}/land", f"{scratch}/table", f"{scratch}/ckpt"]
    main(args)
    with open(f"{scratch}/land/b.txt", "w") as f:
        f.write("b\n\n")
    main(args)
    from keyline.streaming.running import RunningAggregate

    got = sorted(tuple(r) for r in RunningAggregate(f"{scratch}/table", ["word"]).read(spark).collect())
    assert got == [("", 1), ("a", 1), ("b", 3)]


def test_file_ingest_command(spark, scratch, capsys):
    import os

    os.makedirs(f"{scratch}/tree/x")
    for name in ["x/a.txt", "b.txt"]:
        with open(f"{scratch}/tree/{name}", "w") as f:
            f.write(name)
    main(["file-ingest", f"{scratch}/tree", f"{scratch}/table"])
    main(["file-ingest", f"{scratch}/tree", f"{scratch}/table"])
    outputs = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()[-2:]]
    assert outputs == [{"added": 2}, {"added": 0}]


def test_traffic_merge_command_merges_each_file_once(spark, scratch, capsys):
    from keyline.streaming.incremental import TotalsTable

    batch = spark.createDataFrame([("f1", "x\tp\tx\tx\tx\tx\t1\t2\t3\t4"), ("f2", "x\tq\tx\tx\tx\tx\t5\t5\t5\t5")],
                                  "log_file string, line string")
    batch.write.parquet(f"{scratch}/batch")
    main(["traffic-merge", f"{scratch}/batch", f"{scratch}/totals"])
    main(["traffic-merge", f"{scratch}/batch", f"{scratch}/totals"])
    outputs = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()[-2:]]
    assert outputs == [{"merged": True}, {"merged": False}]
    got = sorted(tuple(r) for r in TotalsTable(spark, f"{scratch}/totals").totals().collect())
    assert got == [("p", 1, 2, 3, 4), ("q", 5, 5, 5, 5)]

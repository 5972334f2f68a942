import gzip
import os

import pytest

from keyline.operators import aggregates as agg
from keyline.sources.sinks import write_delimited

from .conftest import lines_df, read_parts


def _tree(root):
    os.makedirs(f"{root}/d/sub")
    with open(f"{root}/d/a.txt", "w") as f:
        f.write("x\ty\n")
    with open(f"{root}/d/sub/b.txt", "w") as f:
        f.write("x\n")
    with open(f"{root}/d/_skip", "w") as f:
        f.write("z\n")
    return f"{root}/d"


def test_text_sink_writes_values_unchanged(spark, scratch):
    df = spark.createDataFrame([('a"b', 1), (" p ", 2), ("", 3), (None, 4)], "s string, n int")
    write_delimited(df, f"{scratch}/out", ["s", "n"], order_by=["n"])
    assert "".join(read_parts(f"{scratch}/out")) == 'a"b\t1\n p \t2\n\t3\n\t4\n'
    with pytest.raises(Exception):
        write_delimited(df, f"{scratch}/out", ["s", "n"])


def test_gzip_sink_round_trip(spark, scratch):
    df = agg.word_count(lines_df(spark, ["a\tb", "b"]))
    write_delimited(df, f"{scratch}/out", ["word", "count"], order_by=["word"], compression="gzip")
    parts = sorted(n for n in os.listdir(f"{scratch}/out") if n.startswith("part-"))
    assert parts and all(n.endswith(".gz") for n in parts)
    text = b"".join(gzip.open(f"{scratch}/out/{n}").read() for n in parts)
    assert text == b"a\t1\nb\t2\n"
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/out").collect()) == ["a\t1", "b\t2"]


def test_header_sink_with_several_parts(spark, scratch):
    df = spark.range(0, 50, numPartitions=5).selectExpr("cast(id as string) as v", "id")
    write_delimited(df.repartition(5), f"{scratch}/out", ["v"], order_by=["id"], header=["value"])
    parts = [p for p in read_parts(f"{scratch}/out") if p]
    assert parts[0].startswith("value\n")
    assert "".join(parts).splitlines() == ["value"] + [str(i) for i in range(50)]


# Four distinct multi-byte strings, made up for the test.
TEXTS = ["值一：数据", "值二：文件", "值三：记录", "值四：序列"]

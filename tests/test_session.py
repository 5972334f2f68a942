import pytest

from keyline.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = "file:" + path + "/run-id"


class _Session:
    def __init__(self, master, conf=None, current=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, current)


def test_configured_folder_wins():
    configured = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert shared_dir(configured) == "hdfs:///shared/ckpt"
    assert shared_dir(_Session("yarn", current="hdfs:///c/x")) == "hdfs:///c/x"


def test_local_session_gets_its_own_folder():
    session = _Session("local[4]")
    folder = shared_dir(session)
    assert folder.startswith("file:") and folder == session.sparkContext.getCheckpointDir()


def test_cluster_session_needs_a_shared_folder():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("spark://cluster:7077"))


def test_scale_settings():
    from keyline.session import scale_settings

    assert scale_settings(100 * 2**40)["spark.sql.shuffle.partitions"] == "20000"
    assert scale_settings(5 * 2**40)["spark.sql.shuffle.partitions"] == "5120"
    assert scale_settings(1000, cores=8)["spark.sql.shuffle.partitions"] == "16"

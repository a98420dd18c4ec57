"""Where jobs keep their state: the shared checkpoint folder, never a local folder on a cluster."""

import pytest

from thermohub.sources.workspace import run_folder, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in exposing only what the workspace reads (no cluster is available in tests)."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_session_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_root(_Session("yarn"))


def test_configured_folder_is_used_as_is():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs://nn/shared/ck/"})
    assert shared_root(s) == "hdfs://nn/shared/ck"
    assert run_folder(s, "ingest").startswith("hdfs://nn/shared/ck/ingest-")
    assert run_folder(s, "ingest") != run_folder(s, "ingest")


def test_local_session_gets_its_own_folder():
    s = _Session("local[2]")
    root = shared_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root

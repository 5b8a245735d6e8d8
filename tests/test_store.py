"""Output folders: the session's shared checkpoint folder, per-input folders, fresh run folders."""

from __future__ import annotations

import pytest

from patronage.sources import store


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self._conf = _Conf({"spark.checkpoint.dir": checkpoint} if checkpoint else {})

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return None


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_cluster_session_without_a_checkpoint_folder_is_refused():
    with pytest.raises(ValueError):
        store.checkpoint_root(_Session(_Context("yarn")))


def test_named_checkpoint_folder_is_used():
    session = _Session(_Context("yarn", "hdfs://shared/checkpoints/"))
    assert store.checkpoint_root(session) == "hdfs://shared/checkpoints"


def test_job_folders_split_by_input_and_run():
    session = _Session(_Context("yarn", "hdfs://shared/checkpoints"))
    a = store.job_folder(session, "report", source="/data/a")
    b = store.job_folder(session, "report", source="/data/b/")
    assert a != b and a.startswith("hdfs://shared/checkpoints/patronage/report/input-")
    assert store.job_folder(session, "report", source="/data/a/") == a
    assert store.job_folder(session, "stream", fresh=True) != store.job_folder(session, "stream", fresh=True)

from salesmetrics import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("core settings cannot be changed at runtime")


class _Context:
    master = "local[2]"

    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/run-id"


class _Session:
    def __init__(self, conf, folder=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(folder)


def test_uses_cluster_setting():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared/cp"})
    assert session.checkpoint_root(s) == "hdfs:///shared/cp"
    assert s.sparkContext.folder == "hdfs:///shared/cp/run-id"


def test_uses_application_folder():
    s = _Session({}, folder="/app/cp/abc")
    assert session.checkpoint_root(s) == "/app/cp/abc"


def test_makes_local_folder_only_when_unset():
    s = _Session({})
    root = session.checkpoint_root(s)
    assert root.endswith("/run-id") and "salesmetrics-" in root


def test_work_dirs_are_unique():
    s = _Session({"spark.checkpoint.dir": "/shared"})
    a, b = session.new_work_dir(s, "job"), session.new_work_dir(s, "job")
    assert a != b and a.startswith("/shared/job-")


def test_no_machine_local_folder_on_a_cluster():
    import pytest

    s = _Session({})
    s.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(s)

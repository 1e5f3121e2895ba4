"""Workspaces live under the session's shared checkpoint folder; a cluster without one is refused."""

from __future__ import annotations

import pytest

from delayline.session import checkpoint_root, new_workspace


class _NoDir:
    def isDefined(self):
        return False


class _Ctx:
    """A stand-in SparkContext with no checkpoint folder and a cluster master."""

    master = "yarn"

    class _jsc:
        @staticmethod
        def sc():
            class _Sc:
                @staticmethod
                def getCheckpointDir():
                    return _NoDir()
            return _Sc()


class _Conf:
    @staticmethod
    def get(key, default=None):
        return default


class _ClusterSession:
    conf = _Conf()
    sparkContext = _Ctx()


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_ClusterSession())


def test_workspaces_are_fresh_folders_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    a, b = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))

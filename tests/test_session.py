"""Where intermediate data may go."""

from types import SimpleNamespace

import pytest

from loanlens.session import WorkDirUnset, work_root


def test_cluster_refuses_a_local_warehouse():
    settings = {"spark.sql.warehouse.dir": "file:/warehouse"}
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))
    with pytest.raises(WorkDirUnset):
        work_root(session)

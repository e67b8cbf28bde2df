"""Where jobs write when nothing else is set."""

from types import SimpleNamespace

from quantspark.session import OUTPUT_DIR_CONF, output_root


def session(master, **conf):
    """Stands in for a session on a cluster, which tests cannot start."""
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)),
                           sparkContext=SimpleNamespace(master=master))


def test_tables_never_land_on_one_machine_of_a_cluster():
    local = {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
    assert output_root(session("local[4]", **local)) == "file:/home/spark-warehouse/quantspark"
    assert output_root(session("yarn", **{"spark.sql.warehouse.dir": "hdfs://n/w/"})) == "hdfs://n/w/quantspark"
    assert output_root(session("yarn", **local, **{OUTPUT_DIR_CONF: "file:/shared/out/"})) == "file:/shared/out"
    # The warehouse may be a folder that is mounted on every machine.
    assert output_root(session("yarn", **local)) == "file:/home/spark-warehouse/quantspark"
    assert output_root(session("spark://n:7077", **local)) == "file:/home/spark-warehouse/quantspark"

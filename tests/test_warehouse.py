from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sharetrack.session import (
    list_other_scratch_folders,
    new_scratch_path,
    run_concurrently,
)
from sharetrack.sources import tables
from sharetrack.sources.filesystem import Location
from sharetrack.sources.warehouse import Warehouse
from tests.builders import month
from tests.stops import Stopped, fail_before_commit


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def counts(spark):
    """Return a factory that builds a statistics DataFrame from (month number, total) pairs."""

    def make_stats_df(*monthly_totals):
        rows = [
            (month(month_no), "x", "x", total, 0, 0)
            for month_no, total in monthly_totals
        ]
        columns = [
            "snapshot_month",
            "area",
            "role_name",
            "n_total",
            "n_female",
            "n_unknown",
        ]
        return spark.createDataFrame(rows, columns)

    return make_stats_df


def collect_monthly_totals(df):
    return sorted((row.snapshot_month.month, row.n_total) for row in df.collect())


@pytest.mark.parametrize("name", ["role_stats", "area_stats"])
def test_create_append_and_replace(warehouse, counts, name):
    table = warehouse.table(name)
    assert not table.exists()
    table.create()
    assert table.exists() and table.read().schema == table.schema

    table.append(counts((1, 10), (2, 20)))
    table.append(counts((1, 10)))
    table.create()
    previous_df = table.read()
    table.replace(counts((2, 21)))
    assert collect_monthly_totals(table.read()) == [(2, 21)]
    assert collect_monthly_totals(previous_df) == [(1, 10), (1, 10), (2, 20)]


@pytest.mark.parametrize("name", ["role_stats", "area_stats"])
def test_failed_write_leaves_table_unchanged(warehouse, counts, name):
    table = warehouse.table(name)
    table.replace(counts((1, 10)))
    failing_expr = F.when(
        F.col("n_total") == 30, F.raise_error(F.lit("stopped"))
    ).otherwise(0)
    with pytest.raises(Exception, match="stopped"):
        table.replace(counts((2, 20), (3, 30)).withColumn("n_female", failing_expr))
    assert collect_monthly_totals(table.read()) == [(1, 10)]
    table.append(counts((4, 40)))
    assert collect_monthly_totals(table.read()) == [(1, 10), (4, 40)]


@pytest.mark.parametrize("name", ["role_stats", "area_stats"])
def test_multi_dataframe_write_is_atomic(warehouse, counts, name):
    table = warehouse.table(name)
    table.replace([counts((1, 10)), counts((1, 11), (2, 20))])
    with pytest.raises(ValueError, match="n_female"):
        table.replace([counts((3, 30)), counts((4, 40)).drop("n_female")])
    assert collect_monthly_totals(table.read()) == [(1, 10), (1, 11), (2, 20)]


def test_month_partitions_are_overwritten_cleared_and_added_independently(
    warehouse, counts
):
    table = warehouse.table("area_stats")
    table.replace(counts((1, 10), (2, 20), (3, 30)))
    january_files = {
        path for path in table.read().inputFiles() if str(month(1)) in path
    }

    table.replace_months(counts((2, 21)), [month(2), month(3)])
    table.append_missing_months(counts((1, 11), (4, 40)))
    assert collect_monthly_totals(table.read()) == [(1, 10), (2, 21), (4, 40)]
    assert january_files and january_files < set(table.read().inputFiles())


def test_invalid_rows_and_missing_tables_raise_errors(warehouse, counts):
    table = warehouse.table("area_stats")
    with pytest.raises(ValueError, match="n_female"):
        table.append(counts((1, 10)).drop("n_female"))
    with pytest.raises(Exception, match="no snapshot_month"):
        table.append(
            counts((1, 10)).withColumn("snapshot_month", F.lit(None).cast("date"))
        )
    with pytest.raises(FileNotFoundError):
        warehouse.load("never/saved")


def test_unused_paths_lists_only_superseded_and_uncommitted_versions(warehouse, counts):
    table = warehouse.table("area_stats")
    for monthly_totals in ([(1, 10), (2, 20)], [(2, 21)], [(2, 22)]):
        table.replace_months(counts(*monthly_totals))
    table.append(counts((1, 10)).limit(0))
    for _ in range(2):
        warehouse.save("reports/x", counts((1, 10)))
    with fail_before_commit("x"), pytest.raises(Stopped):
        warehouse.save("reports/x", counts((1, 11)))
    unused = {path.removeprefix(warehouse.path) for path in warehouse.unused_paths()}
    assert unused == {
        f"/area_stats/version=1/snapshot_month={month(2)}",
        "/area_stats/version=2",
        "/reports/x/version=1",
        "/reports/x/version=3",
    }


def test_upserts_replace_rows_by_key_and_are_periodically_compacted(
    spark, warehouse, monkeypatch
):
    def make_spells_df(idents, n_months):
        rows = [(ident, month(1), month(1), n_months) for ident in idents]
        return spark.createDataFrame(rows, table.schema).coalesce(1)

    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 3)
    table = warehouse.table("presence_spells")
    table.append(make_spells_df([None, *map(str, range(20_000))], 0))
    (base_path,) = table.live_paths()
    for batch in range(1, 6):
        table.append(make_spells_df([None, None, str(batch)], batch))
        assert table.live_paths()[0] == base_path and len(table.live_paths()) <= 3
    updated_df = table.read().where("n_months > 0").select("n_months", "ident")
    expected = [*((n, str(n)) for n in range(1, 6)), (5, None), (5, None)]
    assert sorted(updated_df.collect(), key=str) == expected
    assert table.read().count() == 20_002
    matched_df = table.read(make_spells_df([None, "2", "9"], 0))
    assert sorted(row.n_months for row in matched_df.collect()) == [0, 2, 5, 5]


def test_only_partition_over_version_limit_is_compacted(warehouse, counts, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 2)
    table = warehouse.table("area_stats")
    for monthly_totals in ([(1, 10), (2, 20)], [(2, 21)], [(2, 22)]):
        table.append(counts(*monthly_totals))
    assert collect_monthly_totals(table.read()) == [(1, 10), (2, 20), (2, 21), (2, 22)]
    assert (
        table.month_versions() == {month(1): 1, month(2): 4}
        and len(table.live_paths()) == 2
    )


def test_read_does_not_list_old_versions(warehouse, counts, monkeypatch):
    table = warehouse.table("area_stats")
    for month_no in (1, 2, 2):
        table.replace_months(counts((month_no, 10)))
    monkeypatch.delattr(Location, "find")
    assert collect_monthly_totals(table.read()) == [(1, 10), (2, 10)]


def test_small_partition_is_written_as_one_file_regardless_of_task_count(
    warehouse, counts
):
    table = warehouse.table("area_stats")
    table.replace(counts(*((1 + n % 3, n) for n in range(90))).repartition(12))
    assert len(table.read().inputFiles()) == 3


def test_sql_view_returns_current_rows_across_sessions(spark, warehouse, counts):
    table = warehouse.table("area_stats")
    assert (
        warehouse.sql("SELECT * FROM area_stats", ["area_stats"]).schema == table.schema
    )
    table.append(counts((1, 10), (2, 20)))
    table.replace_months(counts((2, 21)))
    assert collect_monthly_totals(spark.sql("SELECT * FROM area_stats")) == [
        (1, 10),
        (2, 21),
    ]
    reopened = Warehouse(spark.newSession(), warehouse.path)
    assert reopened.sql(
        "SELECT sum(n_total) FROM area_stats", ["area_stats"]
    ).first() == (31,)


def test_lists_scratch_folders_of_other_applications(spark, tmp_path, monkeypatch):
    for folder in ("earlier/table-1", "earlier/rdd-7", "unrelated/notes"):
        (tmp_path / folder).mkdir(parents=True)
    monkeypatch.setattr(spark, "conf", {"spark.checkpoint.dir": str(tmp_path)})
    assert list_other_scratch_folders(spark) == [f"{tmp_path}/earlier"]


class FakeClusterContext:
    """Stub SparkContext for a session running on a cluster."""

    master, folder = "yarn", None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    conf = {"spark.checkpoint.dir": "hdfs:/x"}
    cluster_session = SimpleNamespace(sparkContext=FakeClusterContext(), conf=conf)
    assert new_scratch_path(cluster_session, "table").startswith("hdfs:/x/table-")
    conf["spark.checkpoint.dir"] = "hdfs:/y"
    assert new_scratch_path(cluster_session, "table").startswith("hdfs:/y/table-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=FakeClusterContext(), conf={}), "table"
        )


def test_output_path_can_contain_glob_characters(spark, tmp_path):
    (tmp_path / "a[1]{x}" / "version=3").mkdir(parents=True)
    assert Location(spark, str(tmp_path / "a[1]{x}")).find("version=*") == ["version=3"]
    assert Location(spark, str(tmp_path / "absent")).find("version=*") == []


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(1).count, spark.range(2).count) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import frame, collect_tuples
from tillhouse.plans.scratch import materialize, get_checkpoint_root, staging_folder
from tillhouse.sources.filesystem import SharedPath
from tillhouse.sources.warehouse import Warehouse

SCHEMA = "key string, value int"


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose table ``t`` has two rows stored in separate directories."""
    seeded_warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    with seeded_warehouse.commit() as commit:
        commit.append("t", frame(spark, SCHEMA, [("a", 1)]))
        commit.append("t", frame(spark, SCHEMA, [(None, 2)]))
    return seeded_warehouse


def test_failed_commit_leaves_tables_unchanged(spark, warehouse):
    with pytest.raises(InterruptedError), warehouse.commit() as commit:
        commit.overwrite("t", frame(spark, SCHEMA, []))
        commit.append("other", frame(spark, SCHEMA, [("b", 1)]))
        raise InterruptedError
    assert warehouse.version == 1 and "other" not in warehouse.snapshot()
    assert collect_tuples(warehouse.read("t")) == [(None, 2), ("a", 1)]


def test_replace_rewrites_only_affected_directories_and_preserves_previous_version(
    spark, warehouse
):
    before = warehouse.read("t")
    with warehouse.commit() as commit:
        commit.replace(
            "t", frame(spark, SCHEMA, [("a", 5), ("a", 6), ("b", 7)]), ["key"]
        )
    assert collect_tuples(warehouse.read("t")) == [
        (None, 2),
        ("a", 5),
        ("a", 6),
        ("b", 7),
    ]
    assert len(set(before.inputFiles()) - set(warehouse.read("t").inputFiles())) == 1
    assert (
        collect_tuples(before)
        == collect_tuples(warehouse.snapshot(1).read("t"))
        == [(None, 2), ("a", 1)]
    )


@pytest.mark.parametrize("key", ["a", "b c/d=%é", "", None])
def test_partition_update_leaves_other_partitions_unchanged(spark, warehouse, key):
    values = {"a": 1, "b c/d=%é": 2, "z": 3, key: 4}
    with warehouse.commit() as commit:
        commit.create("p", SCHEMA, partition_by="key")
        before = commit.append("p", frame(spark, SCHEMA, values.items()))
    with warehouse.commit() as commit:
        commit.replace("p", frame(spark, SCHEMA, [(key, 5)]), ["key"])
    assert collect_tuples(warehouse.read("p")) == collect_tuples(
        frame(spark, SCHEMA, (values | {key: 5}).items())
    )
    assert len(set(before.inputFiles()) - set(warehouse.read("p").inputFiles())) == 1

    with warehouse.commit() as commit:
        assert collect_tuples(commit.take("p", lambda value: value == "z")) == [
            ("z", 3)
        ]
    assert warehouse.read("p").count() == len(values) - 1


@pytest.mark.parametrize("nulls_match, values", [(True, [1, 3]), (False, [1, 2, 3])])
def test_null_keys_are_replaced_only_with_null_safe_matching(
    spark, warehouse, nulls_match, values
):
    with warehouse.commit() as commit:
        commit.replace("t", frame(spark, SCHEMA, [(None, 3)]), ["key"], nulls_match)
    assert [
        value for (value,) in collect_tuples(warehouse.read("t"), "value")
    ] == values


def test_append_casts_columns_by_name_to_table_schema(spark, warehouse):
    with warehouse.commit() as commit:
        commit.append("t", frame(spark, "value smallint, key string", [(3, "c")]))
        commit.append("t", frame(spark, "value double, key string", [(4.0, "d")]))
    assert warehouse.read("t").dtypes == [("key", "string"), ("value", "int")]
    assert collect_tuples(warehouse.read("t"))[2:] == [("c", 3), ("d", 4)]


@pytest.mark.parametrize(
    "schema, row, error",
    [
        ("key string, value int, extra int", ("a", 1, 1), ValueError),
        ("key string", ("a",), ValueError),
        ("key string, value double", ("a", 1.5), PySparkException),
        ("key string, value bigint", ("a", 2**40), PySparkException),
    ],
)
def test_append_rejects_mismatched_columns_and_lossy_casts(
    spark, warehouse, schema, row, error
):
    with pytest.raises(error), warehouse.commit() as commit:
        commit.append("t", frame(spark, schema, [row]))
    assert warehouse.version == 1


def test_each_commit_increments_version(warehouse):
    for version in range(2, 20):
        with warehouse.commit():
            pass
        assert warehouse.version == version


def test_second_of_two_concurrent_commits_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.commit() as stale_commit:
        stale_commit.take("t")
        with warehouse.commit():
            pass
    assert warehouse.read("t").count() == 2


def _make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_root_uses_configured_directory_and_is_required_on_clusters():
    assert (
        get_checkpoint_root(
            _make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs://shared/work/"})
        )
        == "hdfs://shared/work"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_root(_make_stub_session(master, {}))


def test_materialized_dataframe_is_read_from_checkpoint_root(spark):
    df = materialize(spark.range(3))
    checkpoint_root = get_checkpoint_root(spark).removeprefix("file:")
    assert df.count() == 3 and all(checkpoint_root in file for file in df.inputFiles())


def test_only_application_owned_temp_directories_can_be_removed(spark, tmp_path):
    with pytest.raises(InterruptedError), staging_folder(spark, "test") as staging_dir:
        assert SharedPath(spark, staging_dir).exists()
        raise InterruptedError
    assert not SharedPath(spark, staging_dir).exists()
    with pytest.raises(PermissionError):
        SharedPath(spark, str(tmp_path)).remove()
    with pytest.raises(FileExistsError):
        SharedPath(spark, str(tmp_path)).make_temporary()

"""Session helpers: the shared work area below the checkpoint folder."""

from streamrelay.session import RECOMMENDED_CONF, checkpoint_root, work_dir


def test_work_dirs_are_fresh_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/streamrelay/job-") and b.startswith(root + "/streamrelay/job-")


def test_recommended_settings_keep_the_ui_off_and_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"


def test_change_log_keeps_the_newest_row_per_key(spark, scratch):
    from streamrelay.sources.changelog import ChangeLogTable

    table = ChangeLogTable(spark, f"{scratch}/log", ["topic", "partition"])
    assert table.read() is None
    schema = "topic string, partition int, delivered long"
    table.append(spark.createDataFrame([("a", 0, 1), (None, None, 5)], schema), 0)
    table.append(spark.createDataFrame([("a", 0, 2), ("b", 1, 7)], schema), 1)
    # Batch 1 replayed with different rows: its folder is replaced, not added to.
    table.append(spark.createDataFrame([("a", 0, 3)], schema), 1)
    got = {(r.topic, r.partition): r.delivered for r in table.read().collect()}
    assert got == {("a", 0): 3, (None, None): 5}

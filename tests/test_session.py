"""Work folders come from the session's shared checkpoint setting."""

from tickframe.session import checkpoint_root, new_work_dir


def test_work_folders_live_under_the_checkpoint_setting(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured and root == configured.rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/tickframe/job-") and b.startswith(root + "/tickframe/job-")

"""Where jobs write: the shared folder and fresh run folders."""

from tessera.session import new_run_dir, shared_dir


def test_shared_dir_follows_checkpoint_setting(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_run_dirs_are_new_and_ordered(spark):
    a = new_run_dir(spark, "job")
    b = new_run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/tessera/job/run-")
    assert a.split("/run-")[1][:20] <= b.split("/run-")[1][:20]

"""Session helpers: where jobs write, and the settings parsing relies on."""

from __future__ import annotations

from followtrack.session import checkpoint_root, path_exists, run_folder, use_profile_semantics


def test_checkpoint_root_and_run_folders(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(f"{root}/followtrack/job/")
    assert path_exists(spark, root) and not path_exists(spark, a)


def test_repeated_json_keys_count_by_the_last_one(spark):
    use_profile_semantics(spark)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
    got = spark.sql("""SELECT try_variant_get(try_parse_json('{"a":1,"a":2}'), '$.a', 'int') AS a""").first().a
    assert got == 2

"""Recommended session settings scale the shuffle with the input."""

from shopledger.settings import recommended_settings


def test_shuffle_partitions_follow_the_input_size():
    small = recommended_settings(input_bytes=1 << 30, cores=64)
    large = recommended_settings(input_bytes=100 << 40, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128  # two waves of tasks
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    for settings in (small, large):
        assert settings["spark.sql.adaptive.enabled"] == "true"
        assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"

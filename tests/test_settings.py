from contextlib import ExitStack

from amberline.session import settings


def test_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.amberline.example"
    first = ExitStack()
    second = ExitStack()
    for stack in (first, second):
        stack.enter_context(settings(spark, {key: "on"}))
    first.close()
    assert spark.conf.get(key, None) == "on"
    second.close()
    assert spark.conf.get(key, None) is None

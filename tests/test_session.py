from __future__ import annotations

from contextlib import ExitStack

from creditloom.models.partials import MERGED_UNIONS
from creditloom.session import temporary_setting


def test_temporary_setting_is_restored_after_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with temporary_setting(spark, MERGED_UNIONS, "false"):
            stack.enter_context(temporary_setting(spark, MERGED_UNIONS, "false"))
        assert spark.conf.get(MERGED_UNIONS, None) == "false"
    assert spark.conf.get(MERGED_UNIONS, None) is None

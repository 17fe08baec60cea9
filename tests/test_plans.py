"""Physical plans: column pruning, pushed filters and partial aggregation."""

import contextlib
import io

from mestolo.plans import reports


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_frequency_prunes_and_aggregates_partially(spark, sf01):
    plan = _formatted(reports.ingredient_frequency(spark, sf01))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert "partial_count(1)" in plan

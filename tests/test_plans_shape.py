"""Physical plans: lookups are broadcast, filters reach the scan, top-k avoids a full sort."""

from martlake.plans import clickstream
from martlake.sources.tables import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_referrers_use_take_ordered(spark, small_dir):
    prepared = clickstream.prepare_clicks(read_source(spark, small_dir, "wiki_clicks"))
    plan = _plan(clickstream.page_referrers(prepared))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(curr_title), EqualTo(curr_title,Apache_Spark)]" in plan

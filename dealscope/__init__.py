"""dealscope: campaign attribution of deal impressions, orders and money on Spark.

The package turns raw web-traffic tables (clickstream, page views, the deals
shown on each page, deal pages opened from them, orders and the deal catalog)
into a per deal-day report that splits impressions, orders and money into the
part that came from inside each marketing campaign, the part from outside it,
and the total.

Layout:

* ``dealscope.sources``   - declared source schemas, readers and table writers
* ``dealscope.functions`` - reusable column expressions
* ``dealscope.operators`` - composable ``DataFrame -> DataFrame`` steps
* ``dealscope.plans``     - end-to-end jobs and named queries
* ``dealscope.streaming`` - Structured Streaming versions of the jobs
"""

from dealscope.config import ReportConfig
from dealscope.sources.catalog import Sources

__all__ = ["ReportConfig", "Sources"]

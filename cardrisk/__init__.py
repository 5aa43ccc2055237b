"""cardrisk: risk analytics for labelled card transactions on Apache Spark.

The package turns raw card transactions into a staging table and six
reporting marts, checks every layer with declarative data-quality rules,
and offers further fraud reports, approximate sketches, a fraud-ring graph,
incremental merges and Structured Streaming jobs. Everything is expressed
with the DataFrame API so that Catalyst plans it and executors run it.
"""

from cardrisk.config import RiskParams

__all__ = ["RiskParams"]

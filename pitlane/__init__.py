"""pitlane: point-in-time equity factor analytics on Spark.

Turns landed company filings, daily vendor bars, index membership history and sector records into
monthly, sector-neutral factor scores without look-ahead or survivorship bias, plus the data-quality
gates, coverage audits and exploration queries needed to trust them. Everything is expressed with
the DataFrame API so Catalyst plans it and it scales with the cluster.
"""

from pitlane.policy import Policy

__all__ = ["Policy"]

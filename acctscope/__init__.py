"""Account usage analytics on Spark.

Profiles sign-in account exports, cross-references them by email with the
extracts of the services those accounts were used for, and compares stored
snapshots of the export. Every operator is a DataFrame -> DataFrame step built
from native Spark expressions, so Catalyst can prune, push down and fuse them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

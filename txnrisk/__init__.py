"""Card-transaction fraud analytics on Spark.

The package turns landed card-transaction exports into a clean, partitioned
Parquet table, applies the fraud rules, scores and ranks card holders, and
builds the reporting, profiling and reconciliation tables around them. Every
step is a DataFrame function, so Catalyst plans it and the work runs on the
executors.
"""

from txnrisk.config import DEFAULT_CONFIG, RiskConfig

__all__ = ["DEFAULT_CONFIG", "RiskConfig"]

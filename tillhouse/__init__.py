"""A streaming data warehouse for an online shop, built on Spark DataFrames.

Jobs are defined in `tillhouse.plans`. They are built from `sources` (reading, decoding and writing),
`functions` (column expressions), `operators` (skew-tolerant DataFrame operations) and `streaming`
(restartable micro-batch jobs and the tables they maintain).
"""

__version__ = "0.1.0"

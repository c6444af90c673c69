"""Load, validate and screen public-procurement data on Spark.

Every result is an indicator for manual review, never a finding. Missing values are not imputed,
and every tested case is reported, whether or not it is flagged.
"""

__version__ = "0.1.0"

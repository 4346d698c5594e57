"""Skew-tolerant DataFrame operators that Spark lacks, designed to scale even if one key has a third of all rows."""

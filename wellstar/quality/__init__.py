"""Data quality checks and profiling.

Structural rules catch invalid keys. They cannot catch a missing unit conversion or a scope mismatch
between pipeline branches, because the tables remain valid and the totals look plausible. The other
checks therefore validate each rule at the grain where it is defined.
"""

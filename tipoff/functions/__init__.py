"""Column expressions shared by the standings and scoreboard operators."""

from tipoff.functions.ratios import rounded_ratio, safe_ratio
from tipoff.functions.records import losses, record_display

__all__ = ["rounded_ratio", "safe_ratio", "losses", "record_display"]

"""DataFrame -> DataFrame operators shared by the reports."""

from acctscope.operators.dedupe import keep_first
from acctscope.operators.totals import add_total_row, small_report

__all__ = ["add_total_row", "keep_first", "small_report"]

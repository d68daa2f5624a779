"""Audits that check the log reached the jobs intact and explain any discrepancies."""

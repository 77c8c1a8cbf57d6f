"""Data quality audits for records that the daily report drops, merges or double-counts."""

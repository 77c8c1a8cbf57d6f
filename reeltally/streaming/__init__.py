"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows can reach the shop's database weeks late and must still be counted, so no job drops late data
with a watermark. Spark's state store could therefore never evict anything, and it holds only daily
totals. State that grows with the data or that a late row can retract is kept in stored tables: each
micro-batch reads only the affected part and updates each table once.
"""

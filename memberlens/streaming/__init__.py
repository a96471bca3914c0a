"""Structured Streaming jobs that keep results current as source rows arrive.

Sources are file streams over the table folders. Results are stored tables
updated from ``foreachBatch``: each commit records the micro-batch id it
applied, so a batch replayed after a restart is recognised and not applied
twice, and the stream's checkpoint makes sure no batch is lost.
"""

"""Structured Streaming drivers for the league loads and feed monitoring.

Every stream reads landed files with an explicit schema, keeps its progress in a
checkpoint folder, and hands each micro-batch to ``foreachBatch``.  A batch is
first archived under its batch id (a dynamic partition overwrite, so a replayed
batch rewrites the same partition), and the stored tables are then recomputed
from the archive for the seasons or tabs the batch touched.  A stream stopped
and restarted at any point therefore converges to the batch result.
"""

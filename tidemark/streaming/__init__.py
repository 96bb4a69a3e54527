"""Live versions of the jobs, as Structured Streaming queries.

Every query keeps its progress in a checkpoint folder, so a restarted query
resumes after the last committed batch without losing or repeating rows. For a
bounded replay, ``run_available`` processes everything available and stops.
"""

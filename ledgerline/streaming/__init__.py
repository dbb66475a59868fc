"""Structured Streaming versions of the feed jobs.

Sources are folders where feed files land; each job keeps its progress in
a checkpoint folder on shared storage, so a stopped job resumes where it
left off and every file is processed exactly once. Sinks are Spark's file
sink (exactly-once through its commit log) or a result table replaced per
micro-batch from the job's full state.
"""

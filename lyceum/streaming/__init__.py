"""Structured Streaming versions of the journal and grade loads.

Sources are landing folders of Parquet files that arrive over time; every
query keeps its progress in a checkpoint folder, so a restart neither loses
nor repeats rows.
"""

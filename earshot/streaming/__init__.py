"""Structured Streaming jobs that consume the live play and click logs.

Late plays and clicks must always be counted, so no job sets a watermark, which would drop them.
Streaming state is therefore kept small: counts and matches are persisted in tables, and Spark's
state store holds only distinct clicks or one row per user.

Every job keeps its checkpoint in its output folder and resumes from it on restart, without losing
or duplicating rows. Static tables and the model are pinned when a job starts.
"""

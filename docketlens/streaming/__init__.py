"""Structured Streaming jobs.

Each job processes the files added to its input table since the last run, updates the tables in
``out_dir`` and stops. Rerunning it with the same ``out_dir`` resumes from the checkpoint.
No job sets a watermark, because late data must never be dropped.
"""

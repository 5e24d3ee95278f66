"""Structured Streaming versions of the jobs, for continuously arriving capture files.

Captures may be out of order, late or duplicated. The jobs use no watermarks, so late data is never
dropped. Each job processes the available files, ``files_per_batch`` at a time, and then stops; with
``poll_seconds`` it keeps polling for new files. On restart it resumes from the checkpoint under its
output path. Its output table can be read at any time.
"""

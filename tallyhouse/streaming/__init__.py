"""Structured Streaming jobs that incrementally update stored results.

Each ``start`` takes a stream of raw rows and a folder for both the output and the checkpoint. Restarting
with the same folder resumes without losing or duplicating rows. With an ``interval`` the job runs until
stopped; without one it processes the available data and terminates.
Late data is always included, so no job sets a watermark. The output and checkpoint must stay in sync:
to start from scratch, use a new folder.
"""

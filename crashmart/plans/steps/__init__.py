"""Individual load and profiling steps, each run in isolation on a full table.

Use these to inspect a single step's output when debugging a job.
"""

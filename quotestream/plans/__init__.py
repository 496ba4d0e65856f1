"""Runnable jobs. Each takes a session and the folder holding the stored tables
and returns the job's result as a DataFrame; writes happen inside the job."""

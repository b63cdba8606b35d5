"""Stored tables, the jobs that change them, and runnable (session, folder) jobs."""

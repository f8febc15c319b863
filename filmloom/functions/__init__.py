"""Row-level column expressions shared by all jobs."""

"""End-to-end jobs that combine operators and publish their results."""

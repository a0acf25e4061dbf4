"""Scheduled jobs, each of which reads one layer and writes the next."""

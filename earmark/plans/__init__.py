"""Batch jobs that modify or publish data: loads, corrections, maintenance and exports."""

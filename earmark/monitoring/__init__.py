"""Monitoring for the labelling pipeline: model calls, label quality and table health."""

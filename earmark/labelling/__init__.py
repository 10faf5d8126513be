"""Insight extraction from text: prompts, model backends, reply validation and retries."""

"""Readers and writers: raw records, scoring requests, splits, responses, models."""

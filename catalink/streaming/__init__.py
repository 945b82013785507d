"""Structured Streaming versions of the ingest and search steps.

Every stream keeps its progress in a checkpoint folder, so a stopped stream restarts from the
last committed batch. All output goes through Spark's file sink, which commits each batch once.
"""

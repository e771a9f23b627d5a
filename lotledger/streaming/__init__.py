"""Structured Streaming versions of the batch jobs.

State must cover the full history, so it is never evicted by a watermark. The load and totals streams keep state in the
warehouse, where batch jobs and reports also read it. The news stream keeps seen links and titles in Spark's state store.
"""

"""Batch jobs. Each job takes a ``Workspace``, writes its output there and returns that output."""

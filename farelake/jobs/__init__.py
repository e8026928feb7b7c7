"""Batch jobs that read the warehouse, apply a plan and publish the result."""

"""Reusable DataFrame -> DataFrame operators the jobs are built from."""

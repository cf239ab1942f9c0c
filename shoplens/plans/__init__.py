"""Analyses per domain (behaviour, web traffic, marketing, login security, payments) over typed tables."""

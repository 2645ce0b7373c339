"""Descriptive reports on the sales funnel, advertising and pricing."""

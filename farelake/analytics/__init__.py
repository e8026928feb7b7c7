"""Tap reports and audits, implemented as DataFrame transformations."""

"""Reusable DataFrame operators: trailing windows over snapshots and weighted tiers."""

"""Composite plans: staging tables, the customer profile and its audits."""

"""Warehouse jobs: loads, staging views, marts, refreshes and audits."""

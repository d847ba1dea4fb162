"""Reusable DataFrame operators that the jobs in ``modelyard.plans`` compose."""

"""Measures at work-order, task and job grain."""

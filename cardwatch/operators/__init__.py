"""Operators: latest rows, change detection and merge, fraud rules, report, checks and history."""

"""Audit rules, single-pass rule evaluation and custom SQL reports."""

"""Composed jobs: the scoring run, its reports and the named queries."""

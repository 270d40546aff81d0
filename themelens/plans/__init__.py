"""Composed jobs: the core theme pipeline, reports, profiles, diagnostics, trends and tables."""

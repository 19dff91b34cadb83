"""Sinks: batch folders per load date, catalog tables, ledgers."""

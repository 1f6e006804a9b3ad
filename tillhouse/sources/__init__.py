"""Readers for CSV files, JSON Lines files and URLs. All fail rather than silently drop records."""

"""Readers and writers: project tables, raw workbook files, tidy CSV exports."""

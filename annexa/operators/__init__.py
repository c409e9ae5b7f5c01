"""DataFrame-to-DataFrame operators: sheets, extraction, quality audits, summaries, ranks."""

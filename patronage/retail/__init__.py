"""Invoice lines: loading, cleaning, data quality, trends and cohorts."""

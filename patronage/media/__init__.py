"""Media mix modelling: returns per advertising channel and market, and budget allocation.

Each market has one row per week, so windows partitioned by market are bounded by the number of weeks.
A market's parameter draws are unbounded and are never collected into a single task.
"""

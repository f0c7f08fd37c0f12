"""poolscope: liquidity-pool screening on Spark.

Turns paged JSON snapshots of trading pools into token and pair dimensions and an
append-only history, archives and replays the raw pages, and computes rolling
activity, liquidity, fee and fee-to-liquidity yield metrics over horizons from
five minutes to one day, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"

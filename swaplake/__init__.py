"""Spark jobs for decentralized-exchange swap analytics.

Landed swap events are deduplicated, enriched with transaction gas, daily USD
prices, trader labels and hop numbers into an insert-once fact table, and
queried for pool, trader, volume and gas reports, data-quality checks and
dated CSV exports. Chain logs and API responses are decoded into swaps, in
batch or as streams.
"""

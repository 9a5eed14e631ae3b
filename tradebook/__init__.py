"""Trade-ledger and portfolio analytics on Spark.

Turns exchange order-history exports, hand-entered trades, fiat deposits, USD rate
lists and saved exchange responses for many accounts into valued trade legs, a running
ledger (positions, average prices, realized gains), marked-to-market summaries and a
set of audits and analytics. Every job is a lazy DataFrame plan; only bounded results
(hot-key lists, single values) ever reach Spark's driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]

"""tickframe: market-data analytics on Spark DataFrames.

Decodes recorded exchange feeds into typed tables, builds and resamples OHLC
bars, fills gaps, computes technical indicators and next-bar labels, trains
and applies boosted-tree models, derives trading signals, and folds order
events into FIFO positions and profit-and-loss curves, per symbol and
strategy, in batch and on streams.
"""

__version__ = "0.1.0"

"""sellcast: daily retail sell-out forecasting on Spark DataFrames.

The library turns raw receipt lines, store points, campaign and promotion
intervals, event calendars and monthly market indicators into dense daily
store x channel series, builds point-in-time features, trains and backtests
MLlib forecasters and scores batch forecasts.  Every step is a DataFrame
transformation; nothing passes whole through the driver.
"""

__version__ = "0.1.0"

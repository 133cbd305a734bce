"""Generic DataFrame operators for panel data. Most take a DataFrame and a ``SeriesSpec``."""

"""Daily units sold per store and item."""

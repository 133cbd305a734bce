"""Daily payments per merchant."""

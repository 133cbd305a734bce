"""Monthly passengers per air route."""

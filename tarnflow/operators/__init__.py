"""Feed-agnostic DataFrame transformations that take keys and columns as arguments."""

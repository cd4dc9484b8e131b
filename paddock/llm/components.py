"""Connected components, for the operators that group near-duplicates."""

from paddock.operators.components import connected_components

__all__ = ["connected_components"]

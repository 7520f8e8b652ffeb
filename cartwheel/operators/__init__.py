"""DataFrame operators of the shop model, grouped by layer."""

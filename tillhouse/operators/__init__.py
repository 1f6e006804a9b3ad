"""Generic DataFrame operators with no restaurant-specific logic."""

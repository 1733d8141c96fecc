"""Input tables, stored outputs and scratch space."""

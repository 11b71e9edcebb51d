"""Parse landed pages into typed rows. This package does not write to the warehouse."""

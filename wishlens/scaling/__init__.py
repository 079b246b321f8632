"""Domain-agnostic utilities that keep jobs balanced and restartable at any data volume."""

"""Native column expressions: distances, points and calendar columns."""

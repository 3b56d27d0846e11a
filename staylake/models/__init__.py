"""The nine models: four staging views, two intermediate tables and three marts."""

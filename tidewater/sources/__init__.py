"""Sources: the landed sensor topic, the readings table, and connector settings."""

"""Column-level functions: JSON codecs, tokenising, time parts and text formats."""

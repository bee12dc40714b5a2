"""Column functions: time formatting, JSON codecs, text rendering and word search."""

"""Models: the interest classifier and event clustering."""

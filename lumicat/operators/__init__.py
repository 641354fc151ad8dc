"""DataFrame operators: image sources, decoding, palette, inference, labels, similarity."""

"""DataFrame operators: cleaning and decoding, routing, payload projections,
login derivation, ordered-neighbour sequencing and graph algorithms."""

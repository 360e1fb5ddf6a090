"""DataFrame to DataFrame building blocks: filters, reports, pairing, quality, lines, feed, state."""

"""Writers: CSV layers, the topic, HTTP endpoints and versioned tables."""

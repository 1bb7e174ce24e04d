"""Entry points for multi-layer traffic and trade pipelines, where each layer reads the previous layer's output."""

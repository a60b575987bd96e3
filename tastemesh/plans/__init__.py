"""End-to-end jobs that combine operators with inputs, outputs and checkpoints."""

"""Read input tables and write outputs and intermediate results to shared storage."""

"""Credit risk pipelines built from the operators: feature blocks, datasets, tuning and decisions."""

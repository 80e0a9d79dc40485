"""Classifiers, hyperparameter search and the model registry."""

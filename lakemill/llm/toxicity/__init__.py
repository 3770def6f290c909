"""Document toxicity scoring with a chain of linear classifiers."""

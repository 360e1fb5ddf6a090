"""The traffic-type classifier: features, training, evaluation and scoring."""

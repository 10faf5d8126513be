"""Models trained on stored feedback: text classifiers, topic models and a volume forecast."""

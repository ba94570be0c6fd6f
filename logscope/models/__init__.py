"""Models learned from logs: classifiers, clusters, forecasts, templates and incident rankings."""

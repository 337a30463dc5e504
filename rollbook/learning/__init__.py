"""Models trained on manually labelled data and known records."""

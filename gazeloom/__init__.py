"""Eye-tracking analytics on Spark: from tracker exports to models of questionnaire scores."""

"""Lead-time regression with Spark MLlib: encoding, training, scoring, persistence."""

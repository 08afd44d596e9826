"""Flight delay models: labelling, sampling, feature encoding, training with Spark ML, and scoring."""

"""The data work: DataFrame-to-DataFrame operators, one module per subject."""

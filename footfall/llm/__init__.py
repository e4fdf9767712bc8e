"""Preparing text for language-model training: scoring, filtering, de-duplication,
decontamination, mixing and formatting, each as a Spark job over a table of documents."""

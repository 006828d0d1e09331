"""Text operators that prepare language-model training data from a table of documents."""

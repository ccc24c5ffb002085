"""Text, token and vector jobs for preparing language-model training data."""

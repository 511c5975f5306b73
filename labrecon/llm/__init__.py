"""Preparation of language-model training data: filtering, de-duplication, mixing, tokenising, scoring."""

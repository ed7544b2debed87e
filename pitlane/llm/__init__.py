"""Preparing web text for language models: filtering, de-duplication, scoring, mixing and tokenising."""

"""Text corpus preprocessing for language-model training, from web archives to token files."""
